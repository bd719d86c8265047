"""Related pages: the pages with the most similar sets of linking pages.

Two pages are as related as the pages linking to both are many among the pages
linking to either. Pairs are formed only among the targets of one linking page,
which is far too many for a page that links to everything. The few busiest
linking pages therefore form no pairs. What they add to a pair that shares an
ordinary linker is counted from one bit for each of them. Pairs that share
nothing else are ranked without being formed: their score depends on the bits
they share and on their numbers of linkers alone, so of all pages with the same
bits only those with the fewest linkers can be among the best.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.links import numbered_links
from linkrank.operators.ordering import top_k_per_group
from linkrank.operators.rank import shuffle_partitions
from linkrank.sources.scratch import cut_lineage

#: At most this many linking pages form no pairs; each has one bit.
BUSIEST = 8
#: A linking page with fewer targets always forms pairs.
MANY_TARGETS = 1000
#: Pairs are counted in so many times the usual number of partitions, as they are many more than links.
_PARTS = 4


def _score(shared: Column, left: Column, right: Column) -> Column:
    return shared / (left + right - shared)


def _each_bit(bits: str) -> Column:
    """One row for every bit that is set."""
    return F.explode(F.expr(f"filter(transform(sequence(0, 62), k -> shiftleft(1L, k)), b -> b & {bits} != 0)"))


def _busiest(links: DataFrame, busiest: int, many_targets: int) -> DataFrame:
    """``src, bit`` of the linking pages that form no pairs (at most ``busiest`` rows reach the driver)."""
    rows = links.groupBy("src").agg(F.count("*").alias("targets")).where(F.col("targets") >= many_targets)
    picked = rows.orderBy(F.desc("targets"), "src").limit(busiest).collect()
    return links.sparkSession.createDataFrame([(r["src"], 1 << k) for k, r in enumerate(picked)], "src long, bit long")


def _pairs(links: DataFrame, pages: DataFrame, k: int) -> DataFrame:
    """For every page, the ``k`` best pages that share an ordinary linker: ``title, related, shared, linkers, other``.

    Every target of a linking page gets lists of all its targets, with what their
    scores need. So pairs are formed where they are counted and never move.
    """
    spark = links.sparkSession
    ends = links.join(pages.withColumnRenamed("title", "dst"), "dst")
    targets = links.groupBy("src").agg(F.count("*").alias("targets"))
    part = F.pmod(F.xxhash64("dst"), F.ceil(F.col("targets") / F.lit(MANY_TARGETS)))
    lists = ends.join(targets, "src").groupBy("src", part.alias("part")).agg(F.collect_list(F.struct("dst", "linkers", "bits")).alias("all"))
    columns = F.arrays_zip("ids", "counts", "marks")
    met = (
        ends.select("src", F.col("dst").alias("title"), "linkers", "bits")
        .join(lists.select("src", F.col("all.dst").alias("ids"), F.col("all.linkers").alias("counts"), F.col("all.bits").alias("marks")), "src")
        .repartition(_PARTS * shuffle_partitions(spark), "title")
        .select("title", "linkers", "bits", F.explode(columns).alias("to"))
        .select("title", "linkers", "bits", F.col("to.ids").alias("related"), F.col("to.counts").alias("other"), F.col("to.marks").alias("other_bits"))
        .where("title != related")
    )
    counted = met.groupBy("title", "related").agg(F.count("*").alias("some"), *[F.max(c).alias(c) for c in ("linkers", "bits", "other", "other_bits")])
    shared = (F.col("some") + F.bit_count(F.col("bits").bitwiseAND(F.col("other_bits")))).alias("shared")
    scored = counted.select("title", "related", shared, "linkers", "other")
    order = [_score(F.col("shared"), F.col("linkers"), F.col("other")).desc(), F.col("related").asc()]
    return top_k_per_group(scored, "title", order, k).drop("place")


def _through_busiest(pages: DataFrame, k: int) -> DataFrame:
    """For every page, ``k`` or more of the best pages by the busiest linkers alone; columns as of ``_pairs``.

    Pages with equal bits and equally many linkers have the same best pages.
    """
    marked = pages.where("bits != 0")
    fewest = top_k_per_group(marked, "bits", [F.col("linkers").asc(), F.col("title").asc()], k + 1)
    kinds = marked.select("bits", "linkers").distinct().withColumn("bit", _each_bit("bits"))
    others = fewest.select(
        F.col("title").alias("related"), F.col("linkers").alias("other"), F.col("bits").alias("other_bits")
    ).withColumn("bit", _each_bit("other_bits"))
    both = F.col("bits").bitwiseAND(F.col("other_bits"))
    # Of several bits in common the lowest brings the two together.
    met = kinds.join(others, "bit").where(both.bitwiseAND(-both) == F.col("bit"))
    scored = met.select("bits", "linkers", "related", "other", F.bit_count(both).cast("long").alias("shared"))
    order = [_score(F.col("shared"), F.col("linkers"), F.col("other")).desc(), F.col("related").asc()]
    best = top_k_per_group(scored, ["bits", "linkers"], order, k + 1)
    return (
        marked.join(best, ["bits", "linkers"])
        .where("title != related")
        .select("title", "related", "shared", "linkers", "other")
    )


def related_pages(links: DataFrame, k: int = 10, busiest: int = BUSIEST, many_targets: int = MANY_TARGETS) -> DataFrame:
    """``title, place, related, shared, score``: up to ``k`` related pages for every page.

    ``links`` holds each pair of linking and linked page once, as ``src, dst``.
    Ties go to the smaller title. A pair that both ways of looking find counts
    with the larger number of shared linkers, which is the whole one.
    """
    ends = links.select(F.explode(F.array("src", "dst")).alias("title")).distinct()
    links, names = numbered_links(links, ends)
    marked = links.join(F.broadcast(_busiest(links, busiest, many_targets)), "src", "left")
    pages = cut_lineage(
        marked.groupBy(F.col("dst").alias("title")).agg(
            F.count("*").alias("linkers"), F.bit_or(F.coalesce("bit", F.lit(0).cast("long"))).alias("bits")
        )
    )
    found = _pairs(marked.where("bit is null").select("src", "dst"), pages, k).unionByName(_through_busiest(pages, k))
    whole = found.groupBy("title", "related", "linkers", "other").agg(F.max("shared").alias("shared"))
    scored = whole.withColumn("score", _score(F.col("shared"), F.col("linkers"), F.col("other")))
    best = top_k_per_group(scored, "title", [F.col("score").desc(), F.col("related").asc()], k)
    named = lambda name: names.select(F.col("id").alias(name), F.col("title").alias(f"{name}_name"))
    titled = best.join(named("title"), "title").join(named("related"), "related")
    return titled.select(F.col("title_name").alias("title"), "place", F.col("related_name").alias("related"), "shared", "score")
