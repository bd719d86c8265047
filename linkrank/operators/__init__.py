"""DataFrame operators: extraction, the link graph, the rank update, ordering, reports."""
