"""How far pages lie from a set of starting pages, following links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.links import laid_out
from linkrank.sources.scratch import fresh_folder
from linkrank.sources.stages import save_stage


def click_distances(links: DataFrame, starts: DataFrame) -> DataFrame:
    """``title, start, clicks`` of every page that can be reached from the titles in ``starts``.

    ``clicks`` is the smallest number of links to follow, ``start`` the smallest
    title at that distance. Each round follows only the links of the pages that
    the round before reached, and saves the pages that it finds; there is no
    limit on the number of rounds.
    """
    spark = links.sparkSession
    folder, clicks = fresh_folder(spark, "clicks"), 0
    followed = laid_out(links.select("src", "dst"), "src")
    first = starts.select("title", F.col("title").alias("start"))
    columns = first.withColumn("clicks", F.lit(0)).schema
    save_stage(first, f"{folder}/clicks=0")
    while True:
        reached = spark.read.schema(columns).option("basePath", folder).parquet(folder)
        last = reached.where(F.col("clicks") == clicks).select(F.col("title").alias("src"), "start")
        if last.isEmpty():
            break
        clicks += 1
        found = followed.join(last, "src").groupBy(F.col("dst").alias("title")).agg(F.min("start").alias("start"))
        save_stage(found.join(reached.select("title"), "title", "left_anti"), f"{folder}/clicks={clicks}")
    followed.unpersist()
    return reached
