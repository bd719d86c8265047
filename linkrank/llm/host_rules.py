"""Quality rules for documents, backed by a verdict on the host they come from.

Every document is measured and checked against the rules. Failures are then
counted per host, and each host's failure rate is drawn towards the rate of
all hosts by a beta prior fitted to them, so that a few bad documents do not
condemn a small host. A document is kept if it passes itself and its host's
rate stays below ``most_failures``.

Defined results: a null or empty text has no words and fails; a document
without a host is judged alone; repeated documents count as often as they
occur; extra columns do not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.sources.scratch import cut_lineage
from linkrank.sources.tables import load_table

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50
MOST_FAILURES = 0.5


def _covered(starts: Column, width: int) -> Column:
    """How many positions lie in windows of ``width`` that begin at sorted ``starts``."""
    steps = F.transform(starts, lambda s, i: F.least(F.lit(width), F.coalesce(F.get(starts, i + 1) - s, F.lit(width))))
    return F.aggregate(steps, F.lit(0).cast("int"), lambda total, step: total + step).cast("long")


def document_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` and drops ``text``.

    ``n_repeat_words`` counts the words in three-word windows that occur at
    least twice in the text: the windows' hashes are sorted with their
    positions, so equal ones stand side by side.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(body, f"{SPACE}+"), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(rf"[^\x20\x09-\x0D]"))
    measured = docs.select(
        *[c for c in docs.columns if c != text],
        F.transform(words, lambda w: F.xxhash64(w)).alias("_words"),
        F.length(F.regexp_replace(body, f"{SPACE}+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(body, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        lines.alias("_lines"),
    )
    window = lambda w, i: F.struct(F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)).alias("h"), i.alias("i"))
    measured = measured.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_windows": F.sort_array(F.slice(F.transform("_words", window), 1, F.greatest(F.size("_words") - 2, F.lit(0)))),
        }
    ).drop("_words", "_lines")
    near = lambda i, step: F.get("_windows", i + step)["h"]
    twice = F.filter("_windows", lambda w, i: F.coalesce(w["h"] == near(i, 1), F.lit(False)) | F.coalesce(w["h"] == near(i, -1), F.lit(False)))
    measured = measured.withColumn("_starts", F.sort_array(F.transform(twice, lambda w: w["i"]))).drop("_windows")
    return measured.withColumn("n_repeat_words", _covered(F.col("_starts"), 3)).drop("_starts")


def host_rates(judged: DataFrame, host: str, failed: str) -> DataFrame:
    """Each host's documents, failures and shrunken failure rate.

    The beta prior's mean and strength come from the hosts' own rates, by the
    method of moments; the driver reads those two numbers only.
    """
    hosts = cut_lineage(
        judged.where(F.col(host).isNotNull())
        .groupBy(host)
        .agg(F.count("*").alias("documents"), F.sum(F.col(failed).cast("long")).alias("failures"))
    )
    rate = F.col("failures") / F.col("documents")
    mean, spread, noise = hosts.agg(
        F.sum("failures") / F.sum("documents"), F.var_pop(rate), F.avg(1 / F.col("documents"))
    ).first()
    mean, between = mean or 0.0, 0.0
    if mean:
        between = max(spread - mean * (1 - mean) * noise, 1e-6)
    strength = max(mean * (1 - mean) / between - 1, 1.0) if between else 1.0
    return hosts.withColumn("rate", (F.col("failures") + mean * strength) / (F.col("documents") + strength))


def judge_documents(docs: DataFrame, host: str = "source", most_failures: float = MOST_FAILURES) -> DataFrame:
    """``doc_id``, the measures, ``base_failed``, ``host_rate`` and ``kept`` for every row of ``docs``."""
    measures = document_measures(docs.select("doc_id", "text", F.col(host).alias("host")))
    judged = cut_lineage(
        measures.withColumn(
            "base_failed",
            (F.col("n_words") < FEWEST_WORDS)
            | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")),
        )
    )
    rates = host_rates(judged, "host", "base_failed").select("host", F.col("rate").alias("host_rate"))
    return (
        judged.join(rates, "host", "left")
        .withColumn("kept", ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) < most_failures))
        .drop("host")
    )


def host_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rule measures and verdicts of all ``documents``, with their source as host."""
    return judge_documents(load_table(spark, table_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate"
    )
