"""The damped rank update and its iteration.

The update is an unnormalised variant of PageRank::

    rank'(p) = (1 - d) + d * SUM over link occurrences q -> p of rank(q) / deg(q)

``deg(q)`` counts every occurrence on q's lines, including links to titles
that are not pages; the shares sent along those links are lost. A page
without links passes nothing on, and ranks do not sum to one.

Physical layout, chosen so that each iteration shuffles as little as
possible and no single key can overload one task:

* ``pages`` (title, out_degree, fanout) is hash-partitioned by title and
  persisted. Rank frames keep that partitioning, so joining ranks to pages
  never shuffles.
* ``edges`` (src, salt, dst, n) holds one row per distinct link with its
  multiplicity, hash-partitioned by ``(src, salt)`` and persisted when first
  asked for. A page
  with very many distinct targets is split into ``fanout`` buckets by a hash
  of the target, so one hot source is spread over many tasks.
* Per step: the page's share ``rank / out_degree`` is sent to each of its
  buckets (one small, page-sized shuffle), joined to the edges in place,
  summed per target with map-side partial aggregation (so a hub target
  receives at most one row per map task), and joined back to the pages.
* The step's joins are pinned to merge joins, which can spill. Their
  persisted sides are already partitioned and sorted on the join key, so
  neither moves nor is sorted again; without the hint Spark would
  re-broadcast a small page table at every step.
* Runs of several steps use the same layout with a number for every title and
  without the links that lose their share (:meth:`RankGraph.numbered`), so a
  step moves and sorts two numbers a row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.graph import page_links
from linkrank.sources.scratch import cut_lineage, fresh_folder

DAMPING = 0.85
ITERATIONS = 10

# A source page is split into another bucket for every this many distinct
# targets, up to MAX_FANOUT buckets.
TARGETS_PER_BUCKET = 1_000_000
MAX_FANOUT = 4096
# Hot pages (fanout > 1) are broadcast to the edge table only when there are
# at most this many; otherwise they are joined with a shuffle.
MAX_BROADCAST_HOT_PAGES = 100_000


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class RankGraph:
    """Persisted, co-partitioned pages and edges of one link graph.

    ``total_lines`` is the corpus's non-empty line count N (blank-title
    lines included), which sets the starting rank.
    """

    def __init__(self, pages: DataFrame, edges: DataFrame, salted: bool = False, total_lines: int = 0) -> None:
        self.pages = pages
        self.salted = salted
        self.total_lines = total_lines
        self._edges = edges
        self._edges_read = False
        self._numbered: tuple[RankGraph, DataFrame] | None = None

    @property
    def edges(self) -> DataFrame:
        if not self._edges_read:
            # A cached adaptive plan reports its partitioning only once it has run;
            # until then every step would shuffle the edges again.
            self._edges.persist().count()
            self._edges_read = True
        return self._edges

    @property
    def edge_keys(self) -> list[str]:
        return ["src", "salt"] if self.salted else ["src"]

    def numbered(self) -> tuple[RankGraph, DataFrame]:
        """This graph with numbers for titles and links between pages only, and ``title, id`` of every page."""
        if self._numbered is None:
            parts = shuffle_partitions(self.pages.sparkSession)
            names = cut_lineage(self.pages.withColumn("id", F.monotonically_increasing_id()))
            pages = names.select(F.col("id").alias("title"), "out_degree", "fanout")
            pages = pages.repartition(parts, "title").sortWithinPartitions("title").persist()
            pages.count()
            end = lambda name: names.select(F.col("title").alias(name), F.col("id").alias(f"{name}_id"))
            links = self._edges.join(end("src"), "src").join(end("dst"), "dst")
            edges = links.select(F.col("src_id").alias("src"), "salt", F.col("dst_id").alias("dst"), "n")
            edges = edges.repartition(parts, *self.edge_keys).sortWithinPartitions(*self.edge_keys)
            self._numbered = RankGraph(pages, edges, self.salted, self.total_lines), names.select("title", "id")
        return self._numbered

    def release(self) -> None:
        self.pages.unpersist()
        self._edges.unpersist()
        if self._numbered is not None:
            self._numbered[0].release()


def prepare_rank_graph(
    summary: DataFrame,
    targets_per_bucket: int = TARGETS_PER_BUCKET,
    max_fanout: int = MAX_FANOUT,
) -> RankGraph:
    """Builds the persisted page and edge tables from a link summary.

    One job materialises the page table and reads back two numbers: the
    line count N and how many pages must be split into buckets.
    """
    spark = summary.sparkSession
    parts = shuffle_partitions(spark)
    is_link = F.col("target").isNotNull()
    fanout = F.least(
        F.lit(max_fanout),
        F.greatest(F.lit(1), F.ceil(F.col("distinct_targets") / F.lit(targets_per_bucket))),
    ).cast("int")
    titles = (
        summary.groupBy("title")
        .agg(
            F.sum(F.when(~is_link, F.col("n")).otherwise(F.lit(0))).cast("long").alias("lines"),
            F.sum(F.when(is_link, F.col("n")).otherwise(F.lit(0))).cast("long").alias("out_degree"),
            F.count("target").alias("distinct_targets"),
        )
        .select("title", "lines", "out_degree", fanout.alias("fanout"))
        .repartition(parts, "title")
        .sortWithinPartitions("title")
        .persist()
    )
    is_page = F.length("title") > 0
    stats = titles.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).alias("total"),
        F.sum(F.when(is_page & (F.col("fanout") > 1), 1).otherwise(0)).alias("hot"),
    ).first()
    total, hot_pages = int(stats["total"]), int(stats["hot"] or 0)
    pages = titles.where(is_page).select("title", "out_degree", "fanout")
    links = page_links(summary)
    if hot_pages == 0:
        # No page needs splitting: edges are partitioned by source alone.
        edges = links.select("src", F.lit(0).alias("salt"), "dst", F.col("n").cast("long").alias("n"))
        edges = edges.repartition(parts, "src").sortWithinPartitions("src")
        return RankGraph(pages=pages, edges=edges, salted=False, total_lines=total)
    hot = pages.where(F.col("fanout") > 1).select(F.col("title").alias("hot_title"), "fanout")
    side = F.broadcast(hot) if hot_pages <= MAX_BROADCAST_HOT_PAGES else hot
    salted = links.join(side, links["src"] == side["hot_title"], "left").withColumn(
        "salt",
        F.when(F.col("fanout").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64("dst"), F.col("fanout"))).cast("int"),
    )
    edges = salted.select("src", "salt", "dst", F.col("n").cast("long").alias("n"))
    edges = edges.repartition(parts, "src", "salt").sortWithinPartitions("src", "salt")
    return RankGraph(pages=pages, edges=edges, salted=True, total_lines=total)


def starting_rank(total_lines: int) -> F.Column:
    """``1 / N``, N being the corpus's non-empty line count; null for an empty corpus."""
    return F.lit(1.0) / F.lit(float(total_lines)) if total_lines else F.lit(None).cast("double")


def initial_ranks(graph: RankGraph, total_lines: int) -> DataFrame:
    """Every page at its starting rank."""
    return graph.pages.select("title", starting_rank(total_lines).alias("rank"))


def page_shares(graph: RankGraph, ranks: DataFrame, split: F.Column | None = None) -> DataFrame:
    """``src, salt, share``: each linking page's rank split per occurrence, per bucket.

    ``split`` replaces the plain quotient for ranks that are no single number.
    """
    joined = ranks.join(graph.pages.hint("merge"), "title").where(F.col("out_degree") > 0)
    share = (F.col("rank") / F.col("out_degree") if split is None else split).alias("share")
    if not graph.salted:
        return joined.select(F.col("title").alias("src"), share)
    return joined.select(
        F.col("title").alias("src"),
        F.explode(F.sequence(F.lit(0), F.col("fanout") - 1)).alias("salt"),
        share,
    )


def edge_contributions(graph: RankGraph, ranks: DataFrame) -> DataFrame:
    """``src, dst, n, contribution``: rank each distinct link passes on."""
    shares = page_shares(graph, ranks)
    return graph.edges.join(shares.hint("merge"), graph.edge_keys).select(
        "src", "dst", "n", (F.col("n") * F.col("share")).alias("contribution")
    )


def inbound_totals(graph: RankGraph, ranks: DataFrame) -> DataFrame:
    """``dst, inbound``: total share arriving at every target, page or not."""
    return edge_contributions(graph, ranks).groupBy("dst").agg(F.sum("contribution").alias("inbound"))


def known_page_inbound(graph: RankGraph, ranks: DataFrame) -> DataFrame:
    """``title, inbound`` for every page; 0.0 where nothing links to it.

    Totals for targets that are not pages are dropped here; that is where
    their rank is lost.
    """
    inbound = inbound_totals(graph, ranks).withColumnRenamed("dst", "title")
    return graph.pages.select("title").join(inbound.hint("merge"), "title", "left").select(
        "title", F.coalesce(F.col("inbound"), F.lit(0.0)).alias("inbound")
    )


def damped(inbound: str | F.Column, damping: float = DAMPING) -> F.Column:
    """``(1 - d) + d * inbound``, with the base term computed in double."""
    col = F.col(inbound) if isinstance(inbound, str) else inbound
    return (F.lit(1.0) - F.lit(damping)) + F.lit(damping) * col


def rank_step(graph: RankGraph, ranks: DataFrame, damping: float = DAMPING) -> DataFrame:
    """One synchronous update of every page's rank."""
    return known_page_inbound(graph, ranks).select("title", damped("inbound", damping).alias("rank"))


def save_state(ranks: DataFrame) -> DataFrame:
    """Writes a rank state as a table bucketed by title and reads it back.

    The table lives under the checkpoint folder, so the state survives lost
    executors and the plan of the next step starts from it. Bucketing by
    title with as many buckets as shuffle partitions makes the read-back
    partitioned exactly like the page table, so the next step joins it in
    place instead of shuffling the rank vector again. Bucketing is recorded
    in the catalog, so the state is registered under a unique name, read
    back (which resolves the bucketed relation), and the catalog entry is
    dropped again: the frame keeps the relation and the files stay.
    """
    spark = ranks.sparkSession
    name = f"linkrank_state_{uuid.uuid4().hex[:16]}"
    path = fresh_folder(spark, "state")
    ranks.write.bucketBy(shuffle_partitions(spark), "title").option("path", path).saveAsTable(name)
    state = spark.table(name)
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    return state


def with_titles(rows: DataFrame, names: DataFrame) -> DataFrame:
    """``rows`` of a numbered graph with the page's title in ``title`` again."""
    return rows.withColumnRenamed("title", "id").join(names, "id").select("title", *[c for c in rows.columns if c != "title"])


def iterate_ranks(
    graph: RankGraph,
    ranks: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    checkpoint_every: int = 3,
    on_step=None,
) -> DataFrame:
    """Applies ``iterations`` updates and returns the final ranks.

    Every ``checkpoint_every`` steps, and after the last, the ranks are saved
    with :func:`save_state` (a bucketed table on the checkpoint folder), so a
    lost executor replays at most that many steps and plans stay a few steps
    deep. Steps in between are chained lazily: each reads the previous ranks
    exactly once, so nothing is computed twice, and every step keeps the page
    partitioning, so the only shuffle of a step is the per-target sum.
    Caching states instead keeps the whole lineage in every plan and makes
    planning grow with each step. ``checkpoint_every=0`` leaves saving to
    ``on_step(i, ranks)``, which is called after each step and may return a
    replacement frame (for jobs that save every state in their own format).
    Without ``on_step``, several steps run on the numbered graph.
    """
    if on_step is None and checkpoint_every and iterations > 1:
        numbered, names = graph.numbered()
        ranks = names.join(ranks, "title").select(F.col("id").alias("title"), "rank")
        for step in range(1, iterations + 1):
            ranks = rank_step(numbered, ranks, damping)
            if step % checkpoint_every == 0 and step < iterations:
                ranks = save_state(ranks)
        return save_state(with_titles(ranks, names))
    for step in range(1, iterations + 1):
        ranks = rank_step(graph, ranks, damping)
        if checkpoint_every and (step % checkpoint_every == 0 or step == iterations):
            ranks = save_state(ranks)
        if on_step is not None:
            ranks = on_step(step, ranks) or ranks
    return ranks
