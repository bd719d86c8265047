"""Inputs and outputs: declared schemas, corpus files, stage tables, ranking files."""
