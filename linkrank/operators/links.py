"""Links between pages, laid out on the cluster for jobs that follow them round after round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import page_links
from linkrank.operators.ordering import number_rows
from linkrank.operators.rank import shuffle_partitions
from linkrank.sources.scratch import cut_lineage


def page_titles(summary: DataFrame) -> DataFrame:
    """``title`` of every page of a link summary, once each."""
    return summary.where(F.col("target").isNull() & (F.length("title") > 0)).select("title")


def known_links(summary: DataFrame) -> DataFrame:
    """``src, dst, n``: distinct links whose target is a page, with their number of occurrences."""
    return page_links(summary).join(page_titles(summary).withColumnRenamed("title", "dst"), "dst", "left_semi").select(
        "src", "dst", "n"
    )


def laid_out(rows: DataFrame, key: str) -> DataFrame:
    """Keeps ``rows`` in memory, partitioned and sorted by ``key``; a join on it moves the other side only.

    The caller releases it with ``unpersist()``. It is read once here, as Spark
    knows the partitioning of a kept table only after that.
    """
    kept = rows.repartition(shuffle_partitions(rows.sparkSession), key).sortWithinPartitions(key).persist()
    kept.count()
    return kept


def numbered_links(links: DataFrame, pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct ``src, dst`` with numbers for titles, and ``title, id`` of all ``pages``; numbers follow the order of titles.

    Jobs that send values along links many times move far less with numbers.
    """
    names = cut_lineage(number_rows(pages.select("title"), [F.col("title").asc()], "id").select("title", F.col("id").cast("long")))
    end = lambda name: names.select(F.col("title").alias(name), F.col("id").alias(f"{name}_id"))
    ends = links.select("src", "dst").distinct().join(end("src"), "src").join(end("dst"), "dst")
    return cut_lineage(ends.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"))), names
