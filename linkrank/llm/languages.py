"""Names the language of pages and documents by fusing several kinds of evidence.

For each language the posterior multiplies

- the likelihood of the text, from byte-trigram counts of all texts that
  declare a language;
- how often a declaration is right;
- a prior for the host, drawn towards that of its address suffix, which is
  drawn towards that of the whole corpus. The priors are grouped counts of the
  languages found by text and declaration alone.

A text that evenly spread trigrams explain clearly better, or that no language
wins with ``least_probability``, has no language.

Defined results: a null or empty text, or one without letters, has no
language; missing declarations, suffixes and hosts are no evidence; repeated
rows count as often as they occur; without any declared text nothing is known.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.llm.words import text_bytes, text_slices
from linkrank.sources.scratch import cut_lineage
from linkrank.sources.tables import load_table

BUCKETS = 1 << 14
#: So many languages' trigrams are held in memory at a time, and so many are added up together.
BLOCK, ADDED = 64, 4
DECLARATION_TRUST = 0.9
PRIOR_WEIGHT = 10.0
#: Overlapping trigrams are no independent evidence; their logarithms count this much.
TEXT_WEIGHT = 0.3
#: A text is no known language if evenly spread trigrams explain it better by this much.
MISFIT = 20.0
_SLICE_BYTES = 1 << 20
# The ids of rejected documents are broadcast up to this many.
_MOST_BROADCAST_IDS = 1_000_000


@dataclass
class LanguageModel:
    """All declared languages in order, and the table of their trigram counts."""

    languages: list[str]
    counts: DataFrame

    def logs(self, languages: list[str]) -> np.ndarray:
        """Logarithmic trigram probabilities over evenly spread ones, a column for each language."""
        table = self.counts.where(F.col("language").isin(languages)).toArrow()
        place = pc.index_in(table.column("language"), pa.array(languages, pa.string())).to_numpy()
        found = np.zeros((BUCKETS, len(languages)))
        found[table.column("bucket").to_numpy(), place] = table.column("n").to_numpy()
        logs = np.log((found + 0.5) / (found.sum(axis=0) + 0.5 * BUCKETS))
        return np.vstack((np.zeros(len(languages)), logs - np.log(1 / BUCKETS)))


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket (from 1) of the trigram at each byte, 0 without letters, and the texts' first bytes."""
    data, offsets = text_bytes(texts)
    folded = np.where((data >= 65) & (data <= 90), data + 32, data)
    letter = (folded >= 128) | ((folded >= 97) & (folded <= 122))
    folded = np.where(letter, folded, 32).astype(np.uint32)
    codes = np.zeros(len(data), dtype=np.int64)
    if len(data) > 2:
        joined = (folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:]) * np.uint32(0x9E3779B1)
        codes[:-2] = np.where(letter[1:-1], (joined >> np.uint32(18)) + 1, 0)
    ends = offsets[1:][np.diff(offsets) > 0]
    codes[ends - 1] = 0
    codes[np.maximum(ends - 2, 0)] = 0
    return codes, offsets


def fit_languages(rows: DataFrame) -> LanguageModel:
    """Counts the trigrams of all ``rows(text, declared)`` by declared language."""

    def rows_of(totals: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for name, counts in totals.items():
            some = np.flatnonzero(counts[1:])
            columns = [pa.array([name] * len(some), pa.string()), pa.array(some), pa.array(counts[1:][some])]
            yield pa.RecordBatch.from_arrays(columns, names=["language", "bucket", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE_BYTES):
                codes, offsets = _trigrams(part.column("text"))
                declared = part.column("declared").dictionary_encode()
                names = declared.dictionary.to_pylist()
                owner = np.repeat(declared.indices.to_numpy().astype(np.int64), np.diff(offsets))
                found = np.bincount(owner * (BUCKETS + 1) + codes, minlength=len(names) * (BUCKETS + 1))
                for name, counts in zip(names, found.reshape(len(names), -1)):
                    totals[name] = totals.get(name, 0) + counts
                if len(totals) > BLOCK:
                    yield from rows_of(totals)
                    totals = {}
        yield from rows_of(totals)

    declared = rows.where("declared is not null and text is not null").select("text", "declared")
    counts = cut_lineage(
        declared.mapInArrow(count, "language string, bucket long, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n"))
    )
    return LanguageModel(sorted(row["language"] for row in counts.select("language").distinct().collect()), counts)


def _block_evidence(rows: DataFrame, logs: np.ndarray, keep_text: bool) -> DataFrame:
    """Appends the log-likelihoods of a block of languages to ``evidence``."""
    others = [c for c in rows.columns if c != "evidence" and (keep_text or c != "text")]
    first = "evidence" not in rows.columns

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE_BYTES):
                codes, offsets = _trigrams(part.column("text"))
                found = [] if first else [part.column("evidence").flatten().to_numpy().reshape(part.num_rows, -1)]
                for at in range(0, logs.shape[1], ADDED):
                    some = np.ascontiguousarray(logs[:, at : at + ADDED])
                    sums = np.zeros((len(codes) + 1, some.shape[1]))
                    np.cumsum(some[codes], axis=0, out=sums[1:])
                    found.append(sums[offsets[1:]] - sums[offsets[:-1]])
                evidence = np.hstack(found)
                edges = np.arange(part.num_rows + 1, dtype=np.int32) * evidence.shape[1]
                column = pa.ListArray.from_arrays(pa.array(edges), pa.array(evidence.reshape(-1)))
                yield pa.RecordBatch.from_arrays([*map(part.column, others), column], names=[*others, "evidence"])

    schema = rows.select(others).schema.add("evidence", T.ArrayType(T.DoubleType()))
    return rows.mapInArrow(weigh, schema)


def text_evidence(rows: DataFrame, model: LanguageModel) -> DataFrame:
    """Replaces ``text`` by ``evidence``: each language's log-likelihood over evenly spread trigrams.

    The texts are read once for each block of languages; the evidence of the
    blocks before is saved with them.
    """
    for at in range(0, len(model.languages), BLOCK):
        rows = cut_lineage(rows) if at else rows
        rows = _block_evidence(rows, model.logs(model.languages[at : at + BLOCK]), at + BLOCK < len(model.languages))
    return rows


def _guesses(found: DataFrame, *keys: str) -> DataFrame:
    """``seen`` for each value of the keys: a map from guessed languages to their counts."""
    counts = found.groupBy(*keys, "guess").agg(F.sum("n").alias("n")).groupBy(*keys)
    return counts.agg(F.map_from_entries(F.collect_list(F.struct("guess", "n"))).alias("seen"))


def _shrunk(seen: Column, above: Column) -> Column:
    """Shares of the counts, drawn towards those of the level above."""
    total = F.aggregate(F.map_values(seen), F.lit(0.0), lambda a, b: a + b)
    count = lambda k: F.coalesce(F.try_element_at(seen, k), F.lit(0.0))
    return F.transform(above, lambda p, k: (count(k) + PRIOR_WEIGHT * p) / (total + PRIOR_WEIGHT))


def _best(scores: Column) -> Column:
    """Index of the highest score, the first of equal ones."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def identify_languages(
    rows: DataFrame, model: LanguageModel | None = None, least_probability: float = 0.5
) -> DataFrame:
    """``id, language, probability`` for every row of ``rows(id, text, declared, suffix, host)``."""
    model = model or fit_languages(rows)
    languages = model.languages
    if not languages:
        return rows.select("id", F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("probability"))
    names = F.array(*map(F.lit, languages))
    known = F.array_contains(names, F.col("declared"))
    right, wrong = np.log(DECLARATION_TRUST), np.log((1 - DECLARATION_TRUST) / max(1, len(languages) - 1))
    told = lambda name: F.when(F.coalesce(known, F.lit(False)), F.when(name == F.col("declared"), right).otherwise(wrong)).otherwise(0.0)
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    weighed = text_evidence(rows.select("id", "declared", "suffix", "host", letters, "text"), model)
    joint = F.zip_with("evidence", names, lambda e, name: TEXT_WEIGHT * e + told(name))
    judged = cut_lineage(
        weighed.select("id", "suffix", "host", joint.alias("joint"), (F.col("letters") & (F.array_max("evidence") > -MISFIT)).alias("fits"))
        .withColumn("guess", F.when(F.col("fits"), _best(F.col("joint"))))
    )
    guesses = judged.where("guess is not null").groupBy("suffix", "host", "guess").agg(F.count("*").cast("double").alias("n"))
    guesses = cut_lineage(guesses)
    overall = {row["guess"]: row["n"] for row in guesses.groupBy("guess").agg(F.sum("n").alias("n")).collect()}
    total = sum(overall.values()) + len(languages)
    base = F.array(*[F.lit((overall.get(k, 0) + 1) / total) for k in range(len(languages))])
    suffixes = _guesses(guesses, "suffix").select("suffix", _shrunk(F.col("seen"), base).alias("suffix_prior"))
    priors = (
        _guesses(guesses, "suffix", "host")
        .join(suffixes, "suffix", "left")
        .withColumn("prior", _shrunk(F.col("seen"), F.coalesce("suffix_prior", base)))
        .select("suffix", "host", "prior")
    )
    chance = F.zip_with("joint", F.coalesce("prior", base), lambda j, p: j + F.log(p))
    share = 1 / F.aggregate("chance", F.lit(0.0), lambda total, c: total + F.exp(c - F.array_max("chance")))
    sure = F.col("fits") & (F.col("share") >= least_probability)
    return (
        judged.join(priors, ["suffix", "host"], "left")
        .withColumn("chance", chance)
        .withColumn("share", share)
        .select(
            "id",
            F.when(sure, F.get(names, _best(F.col("chance")))).alias("language"),
            F.when(F.col("fits"), F.col("share")).otherwise(0.0).alias("probability"),
        )
    )


def page_evidence(pages: DataFrame) -> DataFrame:
    """The visible text, declared language, address suffix and host of ``pages(page_id, url, html)``."""
    hidden = r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[^>]*>"
    declared = F.lower(F.regexp_extract("html", r"""(?i)<html\b[^>]*\blang\s*=\s*["']?([a-z]+)""", 1))
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return pages.select(
        F.col("page_id").alias("id"),
        F.regexp_replace("html", hidden, " ").alias("text"),
        F.when(declared != "", declared).alias("declared"),
        F.coalesce(F.substring_index(host, ".", -1), F.lit("")).alias("suffix"),
        F.coalesce(host, F.lit("")).alias("host"),
    )


def page_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The language of all ``pages``, from their text, markup, address and host."""
    return identify_languages(page_evidence(load_table(spark, table_dir, "pages"))).withColumnRenamed("id", "page_id")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without those whose language cannot be told; ``source`` is the host, ``lang`` the declaration.

    Rows without doc_id stay, and rows that share one go only together. Where no
    text declares a language nothing can be held against any, and all rows stay.
    """
    rows = docs.select(
        F.col("doc_id").alias("id"),
        F.col("text").cast("string").alias("text"),
        F.col("lang").alias("declared"),
        F.lit("").alias("suffix"),
        F.coalesce("source", F.lit("")).alias("host"),
    )
    model = fit_languages(rows)
    if not model.languages:
        return docs
    known = identify_languages(rows, model).groupBy("id").agg(F.max(F.col("language").isNotNull()).alias("known"))
    unknown = cut_lineage(known.where("not known").select(F.col("id").alias("doc_id")))
    if unknown.count() <= _MOST_BROADCAST_IDS:
        # Few documents go, so the texts need not move to meet them.
        unknown = F.broadcast(unknown)
    return docs.join(unknown, "doc_id", "left_anti").select(*docs.columns)
