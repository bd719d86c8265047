"""Profile reports over the dump corpus: graph shape, degrees, data quality.

Each public function takes ``(spark, table_dir)`` and returns a DataFrame.
Graph reports start from one materialised link summary; line reports
(validation, repeats, per-file ingest checks) are narrow scans plus small
aggregations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.markup import (
    has_extra_title,
    has_title_tags,
    link_targets,
    literal_miss_base,
    namespace_prefix,
    title_of,
    utf8_length,
)
from linkrank.operators import profile
from linkrank.operators.extract import titled_lines
from linkrank.operators.graph import link_summary, page_links, page_table
from linkrank.operators.ordering import top_k
from linkrank.plans.corpus_sql import PARSED_LINES_CTE
from linkrank.sources.scratch import cut_lineage, fresh_folder
from linkrank.sources.stages import load_stage, save_stage
from linkrank.sources.tables import load_table


def _dump(spark: SparkSession, table_dir: str) -> DataFrame:
    return load_table(spark, table_dir, "dump_lines")


def _summary(spark: SparkSession, table_dir: str) -> DataFrame:
    return cut_lineage(link_summary(_dump(spark, table_dir).select("line_id", "value"), id_col="line_id"))


def graph_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """One-row profile: lines, pages, links, missing targets, self-links, dead ends, orphans."""
    summary = _summary(spark, table_dir)
    link = F.col("target").isNotNull() & (F.length("title") > 0)
    to_self = link & (F.col("title") == F.col("target"))
    parts = [
        _dump(spark, table_dir).agg(F.count("*").alias("lines")),
        summary.agg(
            F.sum(F.when(F.col("target").isNull(), F.col("n"))).alias("nonempty_lines"),
            F.sum(F.when(link, F.col("n"))).alias("link_occurrences"),
            F.count_if(link).alias("distinct_links"),
            F.sum(F.when(to_self, F.col("n"))).alias("self_links"),
        ),
        page_table(summary).agg(
            F.count("*").alias("pages"), F.count_if(F.col("out_degree") == 0).alias("pages_without_links")
        ),
        profile.target_table(summary).agg(
            F.sum(F.when(~F.col("is_page"), F.col("occurrences"))).alias("missing_target_links"),
            F.count_if("is_page").alias("linked_pages"),
        ),
    ]
    # Each part is one row with its own columns; the greatest value is the only one.
    row = reduce(lambda left, right: left.unionByName(right, allowMissingColumns=True), parts)

    def value(name: str) -> Column:
        return F.coalesce(F.max(name), F.lit(0)).cast("long")

    names = [
        "lines", "nonempty_lines", "pages", "link_occurrences", "distinct_links",
        "missing_target_links", "self_links", "pages_without_links",
    ]
    return row.agg(
        *[value(name).alias(name) for name in names],
        (value("pages") - value("linked_pages")).alias("pages_without_inbound"),
    )


_PROFILE_CTES = (
    PARSED_LINES_CTE
    + """,
page_lines AS (SELECT title, count(*) AS lines FROM titled GROUP BY title),
page_degree AS (SELECT p.title, count(o.dst) AS out_degree FROM pages p LEFT JOIN occ o ON o.src = p.title GROUP BY p.title),
target_stats AS (
  SELECT o.dst AS target, count(*) AS occurrences, count(DISTINCT o.src) AS linking_pages,
         bool_or(p.title IS NOT NULL) AS is_page
  FROM occ o LEFT JOIN pages p ON p.title = o.dst GROUP BY o.dst
)"""
)

GRAPH_SUMMARY_SQL = (
    "WITH "
    + _PROFILE_CTES
    + """
SELECT
  (SELECT count(*) FROM dump_lines) AS lines,
  (SELECT n FROM line_total) AS nonempty_lines,
  (SELECT count(*) FROM pages) AS pages,
  (SELECT count(*) FROM occ) AS link_occurrences,
  (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM occ)) AS distinct_links,
  (SELECT coalesce(sum(occurrences), 0) FROM target_stats WHERE NOT is_page) AS missing_target_links,
  (SELECT count(*) FROM occ WHERE src = dst) AS self_links,
  (SELECT count(*) FROM page_degree WHERE out_degree = 0) AS pages_without_links,
  (SELECT count(*) FROM pages WHERE title NOT IN (SELECT dst FROM occ)) AS pages_without_inbound"""
)


def out_degree_histogram(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pages per out-degree (link occurrences, repeats included)."""
    pages = page_table(_summary(spark, table_dir))
    return pages.groupBy(F.col("out_degree").cast("long").alias("out_degree")).agg(
        F.count(F.lit(1)).cast("long").alias("pages")
    )


OUT_DEGREE_HISTOGRAM_SQL = (
    "WITH " + _PROFILE_CTES + "\nSELECT out_degree, count(*) AS pages FROM page_degree GROUP BY out_degree"
)


def in_degree_per_page(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every page with the link occurrences and distinct pages pointing at it."""
    return profile.inbound_per_page(_summary(spark, table_dir))


IN_DEGREE_PER_PAGE_SQL = (
    "WITH "
    + _PROFILE_CTES
    + """
SELECT p.title, coalesce(t.occurrences, 0) AS inbound_links, coalesce(t.linking_pages, 0) AS linking_pages
FROM pages p LEFT JOIN target_stats t ON t.target = p.title"""
)


def most_linked_targets(spark: SparkSession, table_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most linked targets, pages or not: ``position, target, occurrences, is_page``."""
    targets = profile.target_table(_summary(spark, table_dir))
    order = [F.col("occurrences").desc(), F.col("target").asc()]
    return top_k(targets, order, k).select("position", "target", "occurrences", "is_page")


MOST_LINKED_TARGETS_SQL = (
    "WITH "
    + _PROFILE_CTES
    + """
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, target) AS INTEGER) AS position,
       target, occurrences, is_page
FROM target_stats ORDER BY position LIMIT 100"""
)


def missing_link_targets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Wanted pages: targets that are no page, with occurrences and linking pages."""
    return profile.missing_link_targets(_summary(spark, table_dir))


MISSING_LINK_TARGETS_SQL = (
    "WITH " + _PROFILE_CTES + "\nSELECT target, occurrences, linking_pages FROM target_stats WHERE NOT is_page"
)


def orphan_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pages no link occurrence targets (self-links count as inbound)."""
    return profile.orphan_pages(_summary(spark, table_dir))


ORPHAN_PAGES_SQL = (
    "WITH "
    + _PROFILE_CTES
    + "\nSELECT title, out_degree FROM page_degree WHERE title NOT IN (SELECT dst FROM occ)"
)


def dead_end_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pages without any outgoing link, with the number of lines carrying them."""
    return profile.dead_end_pages(_summary(spark, table_dir))


DEAD_END_PAGES_SQL = (
    "WITH "
    + _PROFILE_CTES
    + """
SELECT d.title, l.lines FROM page_degree d JOIN page_lines l ON l.title = d.title WHERE d.out_degree = 0"""
)


def merged_title_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Titles on two or more lines, merged into one page."""
    return profile.merged_title_pages(_summary(spark, table_dir))


MERGED_TITLE_PAGES_SQL = (
    "WITH "
    + _PROFILE_CTES
    + """
SELECT l.title, l.lines, d.out_degree FROM page_lines l JOIN page_degree d ON d.title = l.title WHERE l.lines >= 2"""
)


def self_link_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pages linking to themselves: ``title, self_links, out_degree``."""
    return profile.self_link_pages(_summary(spark, table_dir))


SELF_LINK_PAGES_SQL = (
    "WITH "
    + _PROFILE_CTES
    + """
SELECT o.src AS title, count(*) AS self_links, any_value(d.out_degree) AS out_degree
FROM occ o JOIN page_degree d ON d.title = o.src WHERE o.src = o.dst GROUP BY o.src"""
)


def reciprocal_links(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pairs of different pages that link to each other, with counts each way."""
    return profile.reciprocal_links(_summary(spark, table_dir))


RECIPROCAL_LINKS_SQL = (
    "WITH "
    + _PROFILE_CTES
    + """,
pair AS (SELECT src, dst, count(*) AS n FROM occ GROUP BY src, dst)
SELECT a.src AS page_a, a.dst AS page_b, a.n AS a_to_b, b.n AS b_to_a
FROM pair a JOIN pair b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst"""
)


def labelled_link_losses(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pages missing inbound links because those links carry a label or section."""
    return profile.labelled_link_losses(_summary(spark, table_dir))


LABELLED_LINK_LOSSES_SQL = (
    "WITH "
    + _PROFILE_CTES
    + """,
lost AS (
  SELECT o.src,
         regexp_replace(regexp_extract(o.dst, '^([^|#]*)', 1), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS base
  FROM occ o
  WHERE o.dst NOT IN (SELECT title FROM pages)
)
SELECT l.base AS title, count(*) AS lost_links, count(DISTINCT l.src) AS linking_pages
FROM lost l JOIN pages p ON p.title = l.base
GROUP BY l.base"""
)


def validate_corpus(spark: SparkSession, table_dir: str) -> DataFrame:
    """Faulty dump lines with their location and the first issue that applies.

    Issues: ``empty_line``, ``no_title_tags``, ``blank_title`` and
    ``extra_title``. The faulty lines are written to a quarantine table,
    which is what is returned.
    """
    value = F.col("value")
    issue = (
        F.when(F.length(value) == 0, F.lit("empty_line"))
        .when(~has_title_tags(value), F.lit("no_title_tags"))
        .when(F.length(title_of(value)) == 0, F.lit("blank_title"))
        .when(has_extra_title(value), F.lit("extra_title"))
    )
    faults = _dump(spark, table_dir).select("line_id", "file", "byte_offset", issue.alias("issue")).where(
        F.col("issue").isNotNull()
    )
    path = fresh_folder(spark, "quarantine-lines")
    save_stage(faults, path)
    return load_stage(spark, path, "line_id bigint, file string, byte_offset bigint, issue string")


VALIDATE_CORPUS_SQL = (
    "WITH "
    + PARSED_LINES_CTE
    + """,
checked AS (
  SELECT p.line_id, p.file, p.byte_offset,
         CASE WHEN p.value = '' THEN 'empty_line'
              WHEN p.title IS NULL THEN 'no_title_tags'
              WHEN p.title = '' THEN 'blank_title'
              WHEN instr(substr(p.value, c.open_at + 7 + c.close_rel - 1 + 8), '<title>') > 0 THEN 'extra_title'
         END AS issue
  FROM parsed p JOIN parsed_close c ON c.line_id = p.line_id
)
SELECT line_id, file, byte_offset, issue FROM checked WHERE issue IS NOT NULL"""
)


def repeated_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Non-empty lines that occur more than once byte for byte.

    Lines are grouped by length and SHA-256 digest; the text itself never
    crosses the shuffle.
    """
    value = F.col("value")
    lines = _dump(spark, table_dir).where(F.length(value) > 0).select(
        "line_id", F.sha2(value, 256).alias("digest"), F.length(value).alias("value_length"), title_of(value).alias("title")
    )
    return (
        lines.groupBy("digest", "value_length", "title")
        .agg(F.count(F.lit(1)).cast("long").alias("copies"), F.min("line_id").alias("first_line_id"))
        .where(F.col("copies") >= 2)
        .select(
            "first_line_id",
            F.when(F.length("title") > 0, F.col("title")).alias("title"),
            "copies",
            F.col("value_length").cast("int").alias("value_length"),
        )
    )


REPEATED_LINES_SQL = (
    "WITH "
    + PARSED_LINES_CTE
    + """
SELECT min(line_id) AS first_line_id, CASE WHEN any_value(title) <> '' THEN any_value(title) END AS title,
       count(*) AS copies, CAST(length(value) AS INTEGER) AS value_length
FROM parsed WHERE value <> ''
GROUP BY value HAVING count(*) >= 2"""
)


def dump_file_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ingest check per dump file: lines, empty lines, bytes, longest line, offsets.

    ``offsets_ok`` says the lines tile the file: ordered by offset, each
    starts where the previous one ended (its UTF-8 length plus a newline),
    the first at 0. Without sorting a file in one task this holds exactly
    when starts are distinct, ends are distinct, one line starts at 0 and
    every end but one is another line's start.
    """
    dump = _dump(spark, table_dir).select("file", "byte_offset", utf8_length(F.col("value")).alias("len"))
    stats = dump.groupBy("file").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sum(F.when(F.col("len") == 0, 1).otherwise(0)).cast("long").alias("empty_lines"),
        F.sum(F.col("len") + 1).cast("long").alias("bytes"),
        F.max("len").cast("long").alias("max_line_bytes"),
    )
    marks = dump.select("file", F.col("byte_offset").alias("pos"), F.lit(1).alias("s"), F.lit(0).alias("e")).unionByName(
        dump.select("file", (F.col("byte_offset") + F.col("len") + 1).alias("pos"), F.lit(0).alias("s"), F.lit(1).alias("e"))
    )
    per_pos = marks.groupBy("file", "pos").agg(F.sum("s").alias("s"), F.sum("e").alias("e"))
    checks = per_pos.groupBy("file").agg(
        F.max("s").alias("max_s"),
        F.max("e").alias("max_e"),
        F.sum(F.when((F.col("s") == 1) & (F.col("e") == 1), 1).otherwise(0)).alias("linked"),
        F.max(F.when((F.col("pos") == 0) & (F.col("s") == 1), 1).otherwise(0)).alias("starts_at_zero"),
    )
    ok = (
        (F.col("max_s") <= 1)
        & (F.col("max_e") <= 1)
        & (F.col("starts_at_zero") == 1)
        & (F.col("linked") == F.col("lines") - 1)
    )
    return stats.join(checks, "file").select(
        "file", "lines", "empty_lines", "bytes", "max_line_bytes", ok.alias("offsets_ok")
    )


DUMP_FILE_PROFILE_SQL = """
WITH l AS (
  SELECT file, byte_offset, CAST(octet_length(encode(value)) AS BIGINT) AS len FROM dump_lines
), seq AS (
  SELECT *, lag(byte_offset + len + 1) OVER (PARTITION BY file ORDER BY byte_offset) AS expected
  FROM l
)
SELECT file, count(*) AS lines, CAST(sum(CASE WHEN len = 0 THEN 1 ELSE 0 END) AS BIGINT) AS empty_lines,
       CAST(sum(len + 1) AS BIGINT) AS bytes, max(len) AS max_line_bytes,
       bool_and(CASE WHEN expected IS NULL THEN byte_offset = 0 ELSE byte_offset = expected END) AS offsets_ok
FROM seq GROUP BY file"""


def approx_distinct_targets(spark: SparkSession, table_dir: str, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct link targets and distinct linking pages, in one pass.

    HyperLogLog sketches are merged map-side, so nothing is shuffled but one
    sketch per task; ``rsd`` keeps the error well inside 2%.
    """
    titled = titled_lines(_dump(spark, table_dir).select("line_id", "value"), id_col="line_id")
    occurrences = titled.select("title", F.explode(link_targets(F.col("value"))).alias("target"))
    return occurrences.agg(
        F.approx_count_distinct("target", rsd).cast("long").alias("distinct_targets"),
        F.approx_count_distinct("title", rsd).cast("long").alias("linking_pages"),
    )


APPROX_DISTINCT_TARGETS_SQL = (
    "WITH "
    + PARSED_LINES_CTE
    + "\nSELECT count(DISTINCT dst) AS distinct_targets, count(DISTINCT src) AS linking_pages FROM occ"
)


def approx_heavy_targets(spark: SparkSession, table_dir: str, share: float = 0.001) -> DataFrame:
    """Targets receiving at least ``share`` of all link occurrences.

    Counted exactly with map-side combining (so a heavy target costs one row
    per task), then filtered against the total; exact counts satisfy any
    approximation bound.
    """
    summary = _summary(spark, table_dir)
    targets = profile.target_table(summary).select("target", "occurrences")
    total = page_links(summary).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return targets.where(F.col("occurrences") >= F.lit(share * float(total)))


APPROX_HEAVY_TARGETS_SQL = (
    "WITH "
    + PARSED_LINES_CTE
    + """,
counts AS (SELECT dst AS target, count(*) AS occurrences FROM occ GROUP BY dst)
SELECT target, occurrences FROM counts WHERE occurrences >= 0.001 * (SELECT count(*) FROM occ)"""
)



def _namespace_of(named: DataFrame, alias: str) -> tuple[DataFrame, F.Column]:
    """Join side (prefix -> id, renamed by ``alias``) and the resulting namespace id (0 when none)."""
    side = named.select(F.col("prefix").alias(f"_{alias}_prefix"), F.col("ns_id").alias(f"_{alias}_ns"))
    return side, F.coalesce(F.col(f"_{alias}_ns"), F.lit(0))


def namespace_link_matrix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Link occurrences between title namespaces: how the namespaces feed each other.

    One row per (linking page's namespace, target's namespace) with
    ``links`` (occurrences) and ``to_pages`` (occurrences whose target is a
    page). A namespace is the namespaces row whose non-empty prefix equals
    the text before the first ``:``, else 0. Links are first summed per
    (source namespace, target), so a hub target is one row per namespace
    when it meets the page list; the namespace table is small and broadcast.
    """
    summary = _summary(spark, table_dir)
    named = load_table(spark, table_dir, "namespaces").where(F.length("prefix") > 0).select("prefix", "ns_id")
    src_side, src_ns = _namespace_of(named, "src")
    dst_side, dst_ns = _namespace_of(named, "dst")
    edges = page_links(summary).withColumn("_src_head", namespace_prefix(F.col("src")))
    per_target = (
        edges.join(F.broadcast(src_side), F.col("_src_head") == F.col("_src_prefix"), "left")
        .groupBy(src_ns.alias("src_ns"), "dst")
        .agg(F.sum("n").alias("n"))
    )
    titles = page_table(summary).select(F.col("title").alias("dst"), F.lit(True).alias("_is_page"))
    marked = per_target.join(titles, "dst", "left").withColumn("_dst_head", namespace_prefix(F.col("dst")))
    located = marked.join(F.broadcast(dst_side), F.col("_dst_head") == F.col("_dst_prefix"), "left")
    return located.groupBy(F.col("src_ns").cast("int").alias("src_ns"), dst_ns.cast("int").alias("dst_ns")).agg(
        F.sum("n").cast("long").alias("links"),
        F.sum(F.when(F.col("_is_page"), F.col("n")).otherwise(0)).cast("long").alias("to_pages"),
    )


NAMESPACE_LINK_MATRIX_SQL = (
    "WITH "
    + _PROFILE_CTES
    + """,
ns AS (SELECT prefix, ns_id FROM namespaces WHERE prefix <> ''),
located AS (
  SELECT coalesce(a.ns_id, 0) AS src_ns, coalesce(b.ns_id, 0) AS dst_ns,
         o.dst IN (SELECT title FROM pages) AS to_page
  FROM occ o
  LEFT JOIN ns a ON instr(o.src, ':') > 0 AND a.prefix = substr(o.src, 1, instr(o.src, ':') - 1)
  LEFT JOIN ns b ON instr(o.dst, ':') > 0 AND b.prefix = substr(o.dst, 1, instr(o.dst, ':') - 1)
)
SELECT CAST(src_ns AS INTEGER) AS src_ns, CAST(dst_ns AS INTEGER) AS dst_ns, count(*) AS links,
       CAST(sum(CASE WHEN to_page THEN 1 ELSE 0 END) AS BIGINT) AS to_pages
FROM located GROUP BY 1, 2"""
)


def _near_form(text: F.Column) -> F.Column:
    """Loose form of a link target or title: underscores as spaces, lower case."""
    return F.lower(F.replace(text, F.lit("_"), F.lit(" ")))


def near_miss_targets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Links that miss a page only by case, underscores, a label or a section.

    One row per target that is no page but whose loose form (see
    ``_near_form``), whole or cut before a label or section, equals that of at
    least one title: target,
    occurrences, linking_pages, page (the smallest such title) and
    candidates (how many titles share that form). Titles are grouped by form
    first, so a target meets one row per form, never every similar title.
    """
    summary = _summary(spark, table_dir)
    forms = (
        page_table(summary)
        .groupBy(_near_form(F.col("title")).alias("form"))
        .agg(F.min("title").alias("page"), F.count(F.lit(1)).cast("long").alias("candidates"))
    )
    target = F.col("target")
    tried = F.array_distinct(F.array(_near_form(target), _near_form(literal_miss_base(target))))
    missing = profile.target_table(summary).where(~F.col("is_page")).withColumn("form", F.explode(tried))
    return (
        missing.where(F.col("form") != "")
        .join(forms, "form")
        .groupBy("target", "occurrences", "linking_pages")
        .agg(F.min("page").alias("page"), F.sum("candidates").alias("candidates"))
    )


NEAR_MISS_TARGETS_SQL = (
    "WITH "
    + _PROFILE_CTES
    + r""",
forms AS (
  SELECT lower(replace(title, '_', ' ')) AS form,
         min(title) AS page, count(*) AS candidates
  FROM pages GROUP BY 1
),
missing AS (
  SELECT target, occurrences, linking_pages, lower(replace(target, '_', ' ')) AS form
  FROM target_stats WHERE NOT is_page
  UNION
  SELECT target, occurrences, linking_pages,
         lower(replace(regexp_replace(regexp_extract(target, '^([^|#]*)', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '_', ' ')) AS form
  FROM target_stats WHERE NOT is_page
)
SELECT m.target, m.occurrences, m.linking_pages, min(f.page) AS page, CAST(sum(f.candidates) AS BIGINT) AS candidates
FROM missing m JOIN forms f ON f.form = m.form WHERE m.form <> '' GROUP BY 1, 2, 3"""
)
