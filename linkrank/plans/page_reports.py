"""Reports on how pages lie in the link graph: related pages, distances, scores.

Each public function takes ``(spark, table_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.markup import namespace_prefix
from linkrank.operators import hubs, related
from linkrank.operators.clicks import click_distances
from linkrank.operators.cores import core_numbers
from linkrank.operators.graph import link_summary
from linkrank.operators.links import known_links, page_titles
from linkrank.operators.mutual import mutual_groups
from linkrank.operators.ordering import ranked_positions
from linkrank.operators.rank import DAMPING, damped, prepare_rank_graph
from linkrank.operators.rank_vectors import iterate_vectors
from linkrank.operators.reach import estimated_reach
from linkrank.plans.corpus_sql import PARSED_LINES_CTE, SIG12, TEN_STEP_RANKS_CTES, rank_steps_cte
from linkrank.sources.scratch import cut_lineage
from linkrank.sources.tables import load_table

PORTAL = "Portal:"


def _summary(spark: SparkSession, table_dir: str) -> DataFrame:
    lines = load_table(spark, table_dir, "dump_lines").select("line_id", "value")
    return cut_lineage(link_summary(lines, id_col="line_id"))


# Distinct links between pages.
KNOWN_LINKS_CTE = """,
known AS (SELECT DISTINCT src, dst FROM occ WHERE dst IN (SELECT title FROM pages))"""


def related_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Up to ten related pages for every page: ``title, place, related, shared, score``."""
    return related.related_pages(cut_lineage(known_links(_summary(spark, table_dir)).select("src", "dst")))


RELATED_PAGES_SQL = (
    "WITH "
    + PARSED_LINES_CTE
    + KNOWN_LINKS_CTE
    + """,
linkers AS (SELECT dst, count(*) AS n FROM known GROUP BY dst),
pairs AS (
  SELECT a.dst AS title, b.dst AS related, count(*) AS shared
  FROM known a JOIN known b ON a.src = b.src AND a.dst <> b.dst GROUP BY a.dst, b.dst
),
scored AS (
  SELECT p.title, p.related, p.shared, CAST(p.shared AS DOUBLE) / CAST(x.n + y.n - p.shared AS DOUBLE) AS score
  FROM pairs p JOIN linkers x ON x.dst = p.title JOIN linkers y ON y.dst = p.related
),
placed AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY title ORDER BY score DESC, related) AS INTEGER) AS place FROM scored
)
SELECT title, place, related, shared, score FROM placed WHERE place <= 10"""
)


def portal_click_distance(spark: SparkSession, table_dir: str) -> DataFrame:
    """Clicks to every page from the nearest portal page: ``title, clicks, portal``; null where none leads."""
    summary = _summary(spark, table_dir)
    pages = page_titles(summary)
    reached = click_distances(known_links(summary), pages.where(F.startswith("title", F.lit(PORTAL))))
    return pages.join(reached, "title", "left").select("title", "clicks", F.col("start").alias("portal"))


def reach_within_clicks(spark: SparkSession, table_dir: str) -> DataFrame:
    """About how many pages lie within three clicks of every page, itself included: ``title, reach``."""
    summary = _summary(spark, table_dir)
    return estimated_reach(known_links(summary), page_titles(summary), clicks=3)


def densely_linked_core(spark: SparkSession, table_dir: str) -> DataFrame:
    """How deep every page lies in the densely linked core: ``title, core``; 0 for pages without neighbours."""
    summary = _summary(spark, table_dir)
    return core_numbers(known_links(summary), page_titles(summary))


def mutually_reachable_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of pages that readers can click between in both directions: ``title, component, pages``."""
    summary = _summary(spark, table_dir)
    return mutual_groups(known_links(summary), page_titles(summary))


MUTUALLY_REACHABLE_PAGES_SQL = (
    "WITH RECURSIVE "
    + PARSED_LINES_CTE
    + KNOWN_LINKS_CTE
    + """,
leads AS (
  SELECT title AS src, title AS dst FROM pages
  UNION
  SELECT l.src, k.dst FROM leads l JOIN known k ON k.src = l.dst
)
SELECT a.src AS title, min(a.dst) AS component, count(*) AS pages
FROM leads a JOIN leads b ON b.src = a.dst AND b.dst = a.src GROUP BY a.src"""
)


def hubs_and_authorities(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every page's score as an authority and as a hub after ten rounds: ``title, authority, hub``."""
    summary = _summary(spark, table_dir)
    return hubs.hubs_and_authorities(known_links(summary), page_titles(summary))


def _rounds_sql(rounds: int) -> str:
    """Authority and hub scores of every round, scaled to unit length."""
    parts = []
    for k in range(1, rounds + 1):
        for name, key, other, before in ((f"a{k}", "dst", "src", f"h{k - 1}"), (f"h{k}", "src", "dst", f"a{k}")):
            parts.append(f"""
{name} AS MATERIALIZED (
  SELECT title, score / sqrt(sum(score * score) OVER ()) AS score
  FROM (SELECT o.{key} AS title, sum(b.score) AS score FROM inner_links o JOIN {before} b ON b.title = o.{other} GROUP BY o.{key})
)""")
    return ",".join(parts)


HUBS_AND_AUTHORITIES_SQL = (
    "WITH "
    + PARSED_LINES_CTE
    + """,
inner_links AS (SELECT src, dst FROM occ WHERE dst IN (SELECT title FROM pages)),
h0 AS (SELECT title, CAST(1.0 AS DOUBLE) AS score FROM pages),"""
    + _rounds_sql(10)
    + """
SELECT p.title, coalesce(a.score, 0.0) AS authority, coalesce(h.score, 0.0) AS hub
FROM pages p LEFT JOIN a10 a ON a.title = p.title LEFT JOIN h10 h ON h.title = p.title"""
)


def rank_by_origin(summary: DataFrame, namespaces: DataFrame) -> DataFrame:
    """``title, ns_id, rank``: how much of every page's rank after ten steps began in each namespace.

    The list of namespaces is small and fixed; the driver reads it to give each
    one its place in the pages' rank vectors.
    """
    known = {r["prefix"]: r["ns_id"] for r in namespaces.where("prefix != ''").select("prefix", "ns_id").collect()}
    ids = sorted({0, *known.values()})
    prefix, own = namespace_prefix(F.col("title")), F.lit(0)
    for name, ns_id in known.items():
        own = F.when(prefix == name, F.lit(ns_id)).otherwise(own)
    graph = prepare_rank_graph(summary)
    belongs = [F.when(F.col("own") == ns_id, 1.0).otherwise(0.0) for ns_id in ids]
    parts = iterate_vectors(
        graph,
        {"own": own},
        [b / F.lit(float(graph.total_lines or 1)) for b in belongs],
        lambda arrived: [F.lit(1.0 - DAMPING) * b + F.lit(DAMPING) * a for a, b in zip(arrived, belongs)],
    )
    graph.release()
    return (
        parts.select("title", F.posexplode("rank").alias("at", "rank"))
        .where("rank > 0")
        .select("title", F.get(F.array(*map(F.lit, ids)), F.col("at")).cast("int").alias("ns_id"), "rank")
    )


def rank_by_origin_namespace(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every page's rank split by the namespace that it originates from: ``title, ns_id, rank``."""
    return rank_by_origin(_summary(spark, table_dir), load_table(spark, table_dir, "namespaces"))


def _origin_steps_sql(steps: int) -> str:
    return ",".join(
        f"""
v{k} AS MATERIALIZED (
  SELECT title, ns_id, sum(rank) AS rank FROM (
    SELECT title, ns_id, CAST(1.0 AS DOUBLE) - CAST(0.85 AS DOUBLE) AS rank FROM owned
    UNION ALL
    SELECT o.dst, r.ns_id, CAST(0.85 AS DOUBLE) * r.rank / d.deg
    FROM inner_links o JOIN v{k - 1} r ON r.title = o.src JOIN degrees d ON d.title = o.src)
  GROUP BY title, ns_id
)"""
        for k in range(1, steps + 1)
    )


RANK_BY_ORIGIN_NAMESPACE_SQL = (
    "WITH "
    + PARSED_LINES_CTE
    + """,
inner_links AS (SELECT src, dst FROM occ WHERE dst IN (SELECT title FROM pages)),
owned AS (
  SELECT p.title, coalesce(n.ns_id, 0) AS ns_id
  FROM pages p LEFT JOIN namespaces n
    ON n.prefix <> '' AND instr(p.title, ':') > 0 AND n.prefix = substr(p.title, 1, instr(p.title, ':') - 1)
),
v0 AS (SELECT title, ns_id, CAST(1.0 AS DOUBLE) / CAST((SELECT n FROM line_total) AS DOUBLE) AS rank FROM owned),"""
    + _origin_steps_sql(10)
    + "\nSELECT title, CAST(ns_id AS INTEGER) AS ns_id, rank FROM v10"
)


def rank_without_busiest(summary: DataFrame) -> DataFrame:
    """Ranks and positions with and without the page that other pages link to most (see ``rank_sensitivity``)."""
    others = known_links(summary).where("src != dst").groupBy(F.col("dst").alias("title")).agg(F.sum("n").alias("links"))
    lines = summary.where("target is null and title != ''").select("title", F.col("n").alias("lines"))
    found = lines.join(others, "title", "left").orderBy(F.coalesce("links", F.lit(0)).desc(), "title").first()
    hub, hub_lines = (found["title"], found["lines"]) if found else ("", 0)
    graph = prepare_rank_graph(summary)
    start = lambda lines: F.lit(1.0 / lines if lines else 0.0)
    left = lambda rank: F.when(F.col("removed"), 0.0).otherwise(rank)
    ranks = iterate_vectors(
        graph,
        {"removed": F.col("title") == hub},
        [start(graph.total_lines), left(start(graph.total_lines - hub_lines))],
        lambda arrived: [damped(arrived[0]), left(damped(arrived[1]))],
    )
    graph.release()
    placed = lambda rows, k, name: ranked_positions(rows.select("title", F.get("rank", F.lit(k)).alias("rank"))).select(
        "title", F.col("rank").alias(f"rank_{name}"), F.col("position").alias(f"position_{name}")
    )
    after = placed(ranks.where(F.col("title") != hub), 1, "after")
    return placed(ranks, 0, "before").join(after, "title", "left").withColumn("ratio", F.col("rank_after") / F.col("rank_before"))


def rank_sensitivity(spark: SparkSession, table_dir: str) -> DataFrame:
    """How ranks and positions move when the most linked page and its lines are removed.

    Columns ``title, rank_before, position_before, rank_after, position_after,
    ratio``; the last three are null for the removed page. Links to it stay and
    lose their share.
    """
    return rank_without_busiest(_summary(spark, table_dir))


RANK_SENSITIVITY_SQL = (
    "WITH "
    + TEN_STEP_RANKS_CTES
    + """,
hub AS (
  SELECT p.title FROM pages p LEFT JOIN occ o ON o.dst = p.title AND o.src <> p.title
  GROUP BY p.title ORDER BY count(o.src) DESC, p.title LIMIT 1
),
others AS (SELECT title FROM pages WHERE title NOT IN (SELECT title FROM hub)),
lines_left AS (SELECT (SELECT n FROM line_total) - count(*) AS n FROM titled WHERE title IN (SELECT title FROM hub)),
s0 AS (SELECT title, CAST(1.0 AS DOUBLE) / CAST((SELECT n FROM lines_left) AS DOUBLE) AS rank FROM others),"""
    + rank_steps_cte(10, start="s0", name="s", pages="others")
    + f""",
placed AS (SELECT title, rank, rank() OVER (ORDER BY {SIG12.format(col='rank')} DESC) AS position FROM r10),
placed_after AS (SELECT title, rank, rank() OVER (ORDER BY {SIG12.format(col='rank')} DESC) AS position FROM s10)
SELECT b.title, b.rank AS rank_before, b.position AS position_before,
       a.rank AS rank_after, a.position AS position_after, a.rank / b.rank AS ratio
FROM placed b LEFT JOIN placed_after a ON a.title = b.title"""
)
