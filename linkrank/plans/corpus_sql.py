"""Checking SQL (DuckDB dialect) for the corpus parsing and the ten-step rank.

These texts restate, independently of the Spark code, what the jobs
compute, so tests can run them in DuckDB over the same tables and compare.
They are building blocks: each query's own checking SQL lives beside the
query and starts from ``WITH`` plus the blocks it needs.
"""

from __future__ import annotations


def _strip(expr: str) -> str:
    """SQL that strips U+0000..U+0020 from both ends of ``expr`` (Java trim)."""
    return f"regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


# dump_lines rows with their parsed title (null when the tags are missing)
# and link targets (only for non-blank titles).
PARSED_LINES_CTE = f"""
parsed_open AS (
  SELECT line_id, file, byte_offset, value, instr(value, '<title>') AS open_at
  FROM dump_lines
),
parsed_close AS (
  SELECT *, CASE WHEN open_at > 0
                 THEN instr(substr(value, open_at + 7), '</title>') END AS close_rel
  FROM parsed_open
),
parsed AS (
  SELECT line_id, file, byte_offset, value,
         CASE WHEN close_rel > 0
              THEN {_strip("substr(value, open_at + 7, close_rel - 1)")} END AS title
  FROM parsed_close
),
titled AS (
  SELECT line_id, value, title FROM parsed WHERE value <> '' AND title <> ''
),
line_links AS (
  SELECT line_id, title,
         list_filter(
           list_transform(
             regexp_extract_all(value, '\\[\\[[^\\n\\r\\x{{85}}\\x{{2028}}\\x{{2029}}]*?\\]\\]'),
             lambda x: {_strip("replace(replace(x, '[[', ''), ']]', '')")}),
           lambda x: x <> '') AS targets
  FROM titled
),
occ AS (
  SELECT title AS src, unnest(targets) AS dst FROM line_links
),
pages AS (
  SELECT DISTINCT title FROM titled
),
degrees AS (
  SELECT p.title, count(o.dst) AS deg
  FROM pages p LEFT JOIN occ o ON o.src = p.title
  GROUP BY p.title
),
line_total AS (
  SELECT count(*) AS n FROM dump_lines WHERE value <> ''
)"""


def rank_steps_cte(
    iterations: int = 10, damping: str = "0.85", start: str = "r0", name: str = "r", pages: str = "pages"
) -> str:
    """CTEs ``r1`` .. ``rK``: damped steps over ``occ``/``degrees``/``pages`` from ``start``."""
    parts = []
    prev = start
    for i in range(1, iterations + 1):
        parts.append(
            f"""
{name}{i} AS MATERIALIZED (
  SELECT p.title,
         (CAST(1.0 AS DOUBLE) - CAST({damping} AS DOUBLE))
           + CAST({damping} AS DOUBLE) * coalesce(i.inbound, CAST(0.0 AS DOUBLE)) AS rank
  FROM {pages} p
  LEFT JOIN (
    SELECT o.dst, sum(r.rank / d.deg) AS inbound
    FROM occ o JOIN {prev} r ON r.title = o.src JOIN degrees d ON d.title = o.src
    GROUP BY o.dst
  ) i ON i.dst = p.title
)"""
        )
        prev = f"{name}{i}"
    return ",".join(parts)


# Starting ranks 1/N for every page of the corpus.
START_RANKS_CTE = """
r0 AS (
  SELECT title, CAST(1.0 AS DOUBLE) / CAST((SELECT n FROM line_total) AS DOUBLE) AS rank FROM pages
)"""

# Parsed corpus, start and ten steps: CTE r10 holds the final ranks.
TEN_STEP_RANKS_CTES = PARSED_LINES_CTE + "," + START_RANKS_CTE + "," + rank_steps_cte(10)

# A rank rounded to 12 significant digits, for tie-aware ordering.
SIG12 = "CAST(printf('%.11e', {col}) AS DOUBLE)"
