"""Names for columns that an operator adds to a caller's table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added while ``docs`` has a column of that name in any case."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name
