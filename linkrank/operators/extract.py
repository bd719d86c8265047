"""Line-level extraction: page titles and link occurrences.

These are narrow transformations (no shuffle): every line is parsed where it
was read, so extraction scales with the number of input splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.markup import checked_title_of, link_targets, title_of


def titled_lines(lines: DataFrame, id_col: str | None = None, strict: bool = True) -> DataFrame:
    """Non-empty lines that carry a non-blank title, with a ``title`` column added.

    With ``strict`` a non-empty line lacking ``<title>``/``</title>`` fails
    the job with a message naming ``id_col`` (when given); otherwise such a
    line is skipped like a blank title.
    """
    value = F.col("value")
    where = F.col(id_col) if id_col else None
    title = checked_title_of(value, where) if strict else title_of(value)
    return lines.where(F.length(value) > 0).withColumn("title", title).where(F.length("title") > 0)


def extract_pages(lines: DataFrame) -> DataFrame:
    """``line_id, title`` for every dump line with a non-blank title."""
    return titled_lines(lines, id_col="line_id").select("line_id", "title")


def extract_links(lines: DataFrame) -> DataFrame:
    """One row per link occurrence on a titled line.

    Columns ``line_id, title, ordinal, target``; the ordinal is the 1-based
    position of the link among the line's kept links, left to right.
    """
    titled = titled_lines(lines, id_col="line_id")
    return titled.select(
        "line_id",
        "title",
        F.posexplode(link_targets(F.col("value"))).alias("pos", "target"),
    ).select("line_id", "title", (F.col("pos") + 1).cast("int").alias("ordinal"), "target")
