"""Toxicity scores from a factorization machine over hashed terms, fitted to labelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.text import PUNCTUATION, TextHashes, byte_codes, texts_of, word_ranges, written
from fleetpulse.sources.tables import read_table

# The model is fitted to at most this many labelled documents, chosen by a hash of their id.
MAX_LABELLED = 20_000
# The model knows every term that is found in toxic documents more often than chance explains: in at least this many of
# them, and this many standard deviations above its share. More labels bring more terms.
MIN_TOXIC_DOCS = 3
MIN_DEVIATIONS = 3
FACTORS = 4
# Steps of an epoch, so that few labels are learnt from as thoroughly as many.
FEWEST_BATCHES = 12
# The first bytes of longer words are terms too, so that inflected and compound forms share evidence; a stem
# that several different words of a text begin with counts as a further term for each of these numbers of words.
STEM_BYTES = (5, 7)
STEM_WORDS = (2, 3, 5)
THRESHOLD = 0.3


def hashed_terms(text: bytes | None) -> np.ndarray:
    """Sorted distinct hashes of the words of a text and of their stems."""
    codes = byte_codes(text)
    starts, stops = word_ranges(codes, PUNCTUATION)
    hashes = TextHashes(codes)
    words, first = np.unique(hashes.of(starts, stops), return_index=True)
    starts, stops, terms = starts[first], stops[first], [words]
    for size in STEM_BYTES:
        longer = starts[stops - starts > size]
        stems, counts = np.unique(~hashes.of(longer, longer + size), return_counts=True)
        terms += [stems, *(stems[counts >= least] + np.uint64(least) for least in STEM_WORDS)]
    return np.unique(np.concatenate(terms)).view(np.int64)


@dataclass
class FactorizationMachine:
    """Score = bias + linear weights + products of factor vectors for every pair of terms present."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def present(self, terms: np.ndarray) -> np.ndarray:
        """Model terms (by number) among the hashed terms of a text."""
        if not len(self.terms):
            return np.empty(0, int)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return at[self.terms[at] == terms]

    def score(self, present: np.ndarray) -> float:
        vectors = self.factors[present]
        pairs = (vectors.sum(axis=0) ** 2 - (vectors**2).sum(axis=0)).sum() / 2
        return float(_logistic(self.bias + self.weights[present].sum() + pairs))

    def fit(self, rows: list[np.ndarray], labels: np.ndarray, epochs: int = 30, batch: int = 256, rate: float = 0.02, decay: float = 1e-4) -> None:
        """Minimise the logistic loss by Adam steps over batches in a fixed random order."""
        random = np.random.default_rng(7)
        values = [np.array([self.bias]), self.weights, self.factors]
        first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        step = 0
        for _ in range(epochs):
            for chosen in np.array_split(random.permutation(len(rows)), max(FEWEST_BATCHES, len(rows) // batch)):
                if not len(chosen):
                    continue
                terms = np.concatenate([rows[row] for row in chosen])
                text = np.repeat(np.arange(len(chosen)), [len(rows[row]) for row in chosen])
                vectors = values[2][terms]
                sums = _sums(text, vectors, len(chosen))
                squares = np.bincount(text, (vectors**2).sum(axis=1), len(chosen))
                raw = values[0] + np.bincount(text, values[1][terms], len(chosen)) + ((sums**2).sum(axis=1) - squares) / 2
                error = (_logistic(raw) - labels[chosen]) / len(chosen)
                linear = np.bincount(terms, error[text], len(self.terms))
                pairs = _sums(terms, error[text, None] * sums[text], len(self.terms)) - linear[:, None] * values[2]
                slopes = [np.array([error.sum()]), linear + decay * values[1], pairs + decay * values[2]]
                step += 1
                for value, slope, a, b in zip(values, slopes, first, second, strict=True):
                    a += 0.1 * (slope - a)
                    b += 0.001 * (slope**2 - b)
                    value -= rate * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
        self.bias = float(values[0][0])


def _sums(groups: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum of the rows of each group."""
    return np.stack([np.bincount(groups, column, size) for column in rows.T], axis=1)


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [hashed_terms(text) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(terms, pa.list_(pa.int64()))], ["toxic", "terms"])


def _present(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            present = [model.value.present(terms.values.to_numpy()) for terms in batch.column("terms")]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(present, pa.list_(pa.int64()))], ["toxic", "present"])

    return run


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """Fit the model to labelled documents (``labels``: doc_id and toxic 0 or 1).

    At most ``MAX_LABELLED`` labels are used. Labels that are null, contradict each other or have no document are
    left out; without a toxic label every score is the share of toxic labels, 0.
    """
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most"))
    sample = known.filter("toxic = most").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    rows = written(texts_of(docs).join(F.broadcast(sample), "doc_id").mapInArrow(_terms, "toxic int, terms array<long>"), "terms")

    n_docs, n_toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    counts = rows.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.sum("toxic").alias("t"), F.count("*").alias("n"))
    chance = n_toxic / max(n_docs, 1)
    deviations = (F.col("t") - F.col("n") * chance) / F.sqrt(F.col("n") * max(chance * (1 - chance), 1e-9))
    telling = counts.filter((F.col("t") >= MIN_TOXIC_DOCS) & (deviations >= MIN_DEVIATIONS))
    terms = np.sort(np.array([row.term for row in telling.select("term").collect()], np.int64))

    share = (n_toxic + 0.01) / (n_docs + 1)
    random = np.random.default_rng(3)
    model = FactorizationMachine(terms, float(np.log(share / (1 - share))), np.zeros(len(terms)), random.normal(0, 0.01, (len(terms), FACTORS)))
    if len(terms):
        shared = docs.sparkSession.sparkContext.broadcast(model)
        training = rows.mapInArrow(_present(shared), "toxic int, present array<long>").collect()
        model.fit([np.array(row.present, int) for row in training], np.array([row.toxic for row in training], float))
    return model


def _scores(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted: FactorizationMachine = model.value
        for batch in batches:
            scores = [fitted.score(fitted.present(hashed_terms(text))) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return run


def toxicity_scores(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document, from its whole text alone.

    Null and empty texts get the score of a text without known terms. Repeated rows each get a result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return texts_of(docs).mapInArrow(_scores(shared), "doc_id long, score double")


def held_out(doc_id: str = "doc_id"):
    """A fixed quarter of all ids, whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity scores of all documents, learnt from the labels that are not held out."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    scores = toxicity_scores(docs, fit_toxicity(docs, labels.filter(~held_out())))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
