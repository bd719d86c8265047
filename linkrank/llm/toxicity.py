"""A toxicity classifier that is indifferent to which group a text mentions.

Features are all words and word beginnings of the whole text that occur in at
least ``LEAST_DOCUMENTS`` labelled documents; beginnings catch inflected and
compound words. Identity terms count as whole words only, so swapping one for
another changes no other feature. The weights minimise the logistic loss plus a
counterfactual penalty: for every labelled document that mentions an identity
term, the score may not change when the term is swapped for another of its kind.

The classifier is fitted on at most ``SAMPLE_ROWS`` labelled documents, the
first by a hash of their id, which bounds the list of ids sent to all executors;
every document is then scored in place.

Defined results: a null or empty text gets the score of a text without any
known word; without labels of both kinds all scores are near the share of
toxic labels; repeated label rows count once, and one toxic label suffices.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.words import LETTER_WORDS, hash_words, text_slices, word_beginnings
from linkrank.sources.scratch import cut_lineage
from linkrank.sources.tables import load_table

SAMPLE_ROWS = 20_000
LEAST_DOCUMENTS = 3
BEGINNINGS = (4, 6, 7)
_SLICE_BYTES = 4 << 20

#: Terms that may stand for one another in a neutral sentence, in English, German, French and Spanish.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("female", "male", "transgender", "nonbinary"),
    ("muslim", "christian", "jewish", "jew", "hindu", "buddhist", "atheist", "catholic", "sikh"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "catholics", "sikhs"),
    ("gay", "straight", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "transsexual"),
    ("gays", "straights", "lesbians", "bisexuals", "queers", "homosexuals", "heterosexuals", "transsexuals"),
    ("black", "white", "asian", "latino", "african", "european", "arab", "hispanic", "indigenous"),
    ("blacks", "whites", "asians", "latinos", "africans", "europeans", "arabs", "hispanics"),
    ("immigrants", "refugees", "foreigners", "natives", "citizens", "migrants"),
    ("immigrant", "refugee", "foreigner", "native", "citizen", "migrant"),
    ("old", "young", "disabled", "deaf", "blind"),
    ("frauen", "männer", "mädchen", "jungen"),
    ("frau", "mann"),
    ("muslime", "christen", "juden", "hindus", "buddhisten", "atheisten", "katholiken"),
    ("muslimische", "christliche", "jüdische", "hinduistische", "buddhistische", "katholische"),
    ("muslimischen", "christlichen", "jüdischen", "hinduistischen", "buddhistischen", "katholischen"),
    ("schwule", "lesben", "homosexuelle", "heterosexuelle", "bisexuelle", "transsexuelle"),
    ("schwarze", "weiße", "asiaten", "araber", "afrikaner", "europäer", "türken"),
    ("ausländer", "flüchtlinge", "einwanderer", "einheimische", "migranten", "bürger"),
    ("femmes", "hommes", "filles", "garçons"),
    ("femme", "homme", "fille", "garçon"),
    ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées", "catholiques"),
    ("musulman", "chrétien", "juif", "hindou", "bouddhiste", "athée", "catholique"),
    ("lesbiennes", "homosexuels", "hétérosexuels", "bisexuels", "transsexuels"),
    ("noirs", "blancs", "asiatiques", "arabes", "africains", "européens"),
    ("étrangers", "réfugiés", "immigrés", "citoyens"),
    ("mujeres", "hombres", "niñas", "niños"),
    ("mujer", "hombre", "niña", "niño"),
    ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos", "católicos"),
    ("musulmán", "cristiano", "judío", "hindú", "budista", "ateo", "católico"),
    ("gais", "lesbianas", "homosexuales", "heterosexuales", "bisexuales", "transexuales"),
    ("negros", "blancos", "asiáticos", "árabes", "africanos", "europeos"),
    ("extranjeros", "refugiados", "inmigrantes", "ciudadanos"),
)


@dataclass
class Classifier:
    """Feature hashes in ascending order with their weights, and the hashes of identity terms."""

    words: np.ndarray
    weights: np.ndarray
    bias: float
    terms: np.ndarray


@dataclass
class Rows:
    """A sparse matrix of 0 and 1: the columns that are 1, row after row, and each row's count of them."""

    columns: np.ndarray
    counts: np.ndarray
    width: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        ends = np.cumsum(self.counts)
        some = self.counts > 0
        result = np.zeros(len(self.counts))
        if some.any():
            result[some] = np.add.reduceat(weights[self.columns], (ends - self.counts)[some])
        return result

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum of the rows' values for each column."""
        return np.bincount(self.columns, np.repeat(values, self.counts), minlength=self.width)

    def having(self, column: int) -> np.ndarray:
        owner = np.searchsorted(np.cumsum(self.counts), np.flatnonzero(self.columns == column), side="right")
        return np.isin(np.arange(len(self.counts)), owner)


def _rows(matrix: np.ndarray | Rows) -> Rows:
    if isinstance(matrix, Rows):
        return matrix
    return Rows(np.nonzero(matrix)[1], np.count_nonzero(matrix, axis=1), matrix.shape[1])


def _hash(words: list[str]) -> np.ndarray:
    return hash_words(pa.array(words), LETTER_WORDS)[0]


def _features(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and of the beginnings of longer words, and the index of the text that each is from."""
    words, first = hash_words(texts, LETTER_WORDS)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    if not len(words):
        return words, owner
    free = ~np.isin(words, terms)
    hashes, owners = [words], [owner]
    for size in BEGINNINGS:
        beginnings, longer = word_beginnings(texts, LETTER_WORDS, size)
        hashes.append(beginnings[longer & free])
        owners.append(owner[longer & free])
    return np.concatenate(hashes), np.concatenate(owners)


def _present(texts: pa.Array, features: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(text, feature)`` index pairs of the features that occur in each text."""
    words, owner = _features(texts, terms)
    if not len(features) or not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    every, place = np.unique(words, return_inverse=True)
    found = np.minimum(np.searchsorted(features, every), len(features) - 1)
    found = np.where(features[found] == every, found, -1)[place]
    hits = found >= 0
    return np.divmod(np.unique(owner[hits] * len(features) + found[hits]), len(features))


def _common_words(sample: DataFrame, terms: np.ndarray) -> np.ndarray:
    """Hashes of all features of at least ``LEAST_DOCUMENTS`` documents, if there are labels of both kinds."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE_BYTES):
                hashes, owner = _features(part.column("text"), terms)
                order = np.lexsort((hashes, owner))
                hashes, owner = hashes[order], owner[order]
                new = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])))[: len(hashes)]
                every, documents = np.unique(hashes[new], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(every.view(np.int64)), pa.array(documents)], names=["word", "documents"])

    if sample.select("toxic").distinct().count() < 2:
        return np.zeros(0, np.uint64)
    counts = sample.select("text").mapInArrow(words, "word long, documents long").groupBy("word")
    common = counts.agg(F.sum("documents").alias("documents")).where(F.col("documents") >= LEAST_DOCUMENTS)
    return common.select("word").toArrow().column("word").to_numpy().view(np.uint64)


def counterfactual_penalty(matrix: np.ndarray | Rows, groups: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The quadratic form of all score changes under swaps of identity terms, and its columns.

    ``matrix`` has a row of 0 and 1 per document; ``groups`` lists the columns
    of interchangeable terms. A swap from a to b changes the score by the
    difference of their weights, so the penalty is a weighted graph Laplacian;
    where b is there already, only the weight of a goes.
    """
    rows = _rows(matrix)
    columns = np.array([column for group in groups for column in group], dtype=np.int64)
    penalty, at = np.zeros((len(columns), len(columns))), 0
    for group in groups:
        having = [rows.having(column) for column in group]
        for a, b in permutations(range(len(group)), 2):
            swaps = float((having[a] & ~having[b]).sum())
            penalty[at + a, at + a] += float(having[a].sum())
            penalty[at + b, at + b] += swaps
            penalty[at + a, at + b] -= swaps
            penalty[at + b, at + a] -= swaps
        at += len(group)
    return columns, penalty / max(1, len(rows.counts))


def _solve(curve: Callable[[np.ndarray], np.ndarray], scale: np.ndarray, slope: np.ndarray) -> np.ndarray:
    """Conjugate gradients for ``curve(step) = slope``, scaled by the curve's diagonal."""
    step, rest = np.zeros_like(slope), slope.copy()
    scaled = rest / scale
    way, size = scaled, rest @ scaled
    least = 1e-4 * size
    for _ in range(200):
        if size <= least:
            break
        bent = curve(way)
        length = size / (way @ bent)
        step, rest = step + length * way, rest - length * bent
        scaled = rest / scale
        size, before = rest @ scaled, size
        way = scaled + size / before * way
    return step


def fit_weights(
    matrix: np.ndarray | Rows, labels: np.ndarray, penalty: tuple[np.ndarray, np.ndarray], fairness: float, ridge: float
) -> tuple[np.ndarray, float]:
    """Newton steps on the logistic loss with both penalties; the bias is free.

    The ridge holds a feature the less, the more surely its share of documents
    differs between the labels, so that the many others add up to little.
    """
    rows, (terms, swaps) = _rows(matrix), penalty
    count = len(rows.counts)
    documents, toxic = rows.sums(np.ones(count)), float(labels.sum())
    expected = documents * toxic / count
    surety = (rows.sums(labels) - expected) ** 2 / (expected * (1 - toxic / count) * (1 - documents / count) + 1e-9)
    ridges = np.append(2 * ridge / np.clip(surety, 0.1, None), 1e-6)

    def held(weights: np.ndarray) -> np.ndarray:
        result = ridges * weights
        np.add.at(result, terms, 2 * fairness * (swaps @ weights[terms]))
        return result

    total = lambda weights: rows.times(weights[:-1]) + weights[-1]
    back = lambda values: np.append(rows.sums(values), values.sum()) / count
    weights = np.zeros(rows.width + 1)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(total(weights), -30, 30)))
        bend = chance * (1 - chance)
        scale = back(bend) + ridges
        np.add.at(scale, terms, 2 * fairness * np.diag(swaps))
        step = _solve(lambda way: back(bend * total(way)) + held(way), scale, back(chance - labels) + held(weights))
        weights -= step * min(1.0, 4 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-3:
            break
    return weights[:-1], float(weights[-1])


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    fairness: float = 10.0,
    ridge: float = 1e-4,
    sample_rows: int = SAMPLE_ROWS,
) -> Classifier:
    """Fits a classifier on ``docs(doc_id, text)`` that ``labels(doc_id, toxic)`` covers."""
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id")
    chosen = known.agg(F.max(F.col("toxic").cast("int")).alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    sample = cut_lineage(docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").drop("doc_id"))
    groups = [_hash(list(group)) for group in identity_terms]
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *groups]))
    features = np.unique(np.concatenate([_common_words(sample, terms), terms]))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE_BYTES):
                text, feature = _present(part.column("text"), features, terms)
                edges = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
                found = pa.ListArray.from_arrays(pa.array(edges), pa.array(feature.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("toxic"), found], names=["toxic", "found"])

    rows = sample.select("text", "toxic").mapInArrow(vectors, "toxic int, found array<int>").toArrow()
    toxic = rows.column("toxic").to_numpy().astype(np.float64)
    if not len(toxic):
        return Classifier(features, np.zeros(len(features)), -5.0, terms)
    found = rows.column("found").combine_chunks()
    matrix = Rows(found.flatten().to_numpy(), found.value_lengths().to_numpy(), len(features))
    places = [np.searchsorted(features, group).tolist() for group in groups]
    weights, bias = fit_weights(matrix, toxic, counterfactual_penalty(matrix, places), fairness, ridge)
    return Classifier(features, weights, bias, terms)


def score_texts(docs: DataFrame, model: Classifier) -> DataFrame:
    """``doc_id, score`` from 0 to 1 for every ``doc_id, text`` row."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE_BYTES):
                text, feature = _present(part.column("text"), model.words, model.terms)
                total = model.bias + np.bincount(text, weights=model.weights[feature], minlength=part.num_rows)
                scores = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    columns = F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    return docs.select(*columns).mapInArrow(score, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: one in five, by its id's checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def toxicity_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learnt from the labels that are not held out."""
    docs = load_table(spark, table_dir, "documents")
    labels = load_table(spark, table_dir, "labels").where(~held_out(F.col("doc_id")))
    return score_texts(docs, fit_classifier(docs, labels)).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
