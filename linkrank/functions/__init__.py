"""Column expressions for titles, links, namespaces and rank formatting."""
