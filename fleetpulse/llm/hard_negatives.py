"""Hard negatives for contrastive training: rows of another label that are nearly as close to an anchor as its positives.

Anchors with similar directions form clusters. Within a block of candidates, a cluster sorts them once by an upper
bound on their score for any of its members, taken from angles to the cluster's centre. Every member walks that shared
list from the top and stops as soon as the bound proves that nothing further down can enter its results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.text import written

POSITIVES, NEGATIVES = 5, 10
# A negative scores at least 30 % and at most 90 % of its positive.
BAND_PERCENT = (30, 90)
# Components count in units of 1/256, so that scores are whole numbers.
UNIT = 256
# Anchors that are searched for together, as bytes of their vectors.
PASS_BYTES = 32_000_000
# Candidates that a member looks at before it first tests whether to stop; the number doubles each time.
FIRST_STEP = 256
# Whole numbers up to here are exact as floating-point numbers.
EXACT = 2.0**53

FOUND = "anchor_id long, slot int, vec_id long, score long"


def _vectors(column: pa.Array, width: int) -> np.ndarray:
    """A list column as a matrix; longer rows lose what has no counterpart, shorter ones end in zeros."""
    sizes = column.value_lengths().to_numpy()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    rows, at = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    matrix = np.zeros((len(sizes), width))
    matrix[rows[at < width], at[at < width]] = values[at < width]
    return np.floor(UNIT * matrix)


def _products(vectors: np.ndarray, anchor: np.ndarray, largest: float) -> np.ndarray:
    """Exact inner products, given a bound on their size."""
    if largest < EXACT:
        return (vectors @ anchor).astype(np.int64)
    return vectors.astype(np.int64) @ anchor.astype(np.int64)


def _angles(vectors: np.ndarray, lengths: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(vectors @ centre / np.maximum(lengths, 1e-300), -1, 1))


@dataclass
class Search:
    """Anchors of one pass and what is wanted for each: the best ``count`` rows per slot with scores from ``low`` to ``high``."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    clusters: list[tuple[np.ndarray, float, np.ndarray]]  # centre, largest angle to it, members
    same_label: bool
    count: int
    low: np.ndarray
    high: np.ndarray

    def walk(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best rows of a partition of candidates, for every anchor and slot."""
        best = {}
        lengths = np.linalg.norm(self.vectors, axis=1)
        low = self.low.copy()
        for batch in batches:
            ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
            vectors = _vectors(batch.column("embedding"), self.vectors.shape[1])
            sizes = np.linalg.norm(vectors, axis=1)
            for centre, spread, members in self.clusters:
                angles = _angles(vectors, sizes, centre) - spread
                # The least angle to any member; the margin covers rounding.
                bounds = sizes * np.cos(np.maximum(angles - 1e-6, 0))
                order = np.argsort(-bounds)
                listed, bounds = (ids[order], labels[order], vectors[order]), bounds[order]
                for k in members.tolist():
                    at, step = 0, FIRST_STEP
                    while at < len(order) and bounds[at] * lengths[k] + 1 >= low[k].min():
                        part = slice(at, at + step)
                        self._keep(best, low, k, *(x[part] for x in listed), lengths[k] * sizes.max())
                        at, step = at + step, 2 * step
        rows = [(self.ids[k], slot, vec_id, -score) for (k, slot), rows in best.items() for score, vec_id in rows]
        columns = zip(*rows, strict=True) if rows else ([],) * 4
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], ["anchor_id", "slot", "vec_id", "score"])

    def _keep(self, best: dict, low: np.ndarray, k: int, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, largest: float) -> None:
        """Enter a part of the list into the results of anchor ``k`` and raise the scores that later rows need."""
        scores = _products(vectors, self.vectors[k], largest)
        fits = ((labels == self.labels[k]) == self.same_label) & (ids != self.ids[k]) & (scores >= low[k].min())
        ids, scores = ids[fits], scores[fits]
        for slot in range(low.shape[1]):
            chosen = np.flatnonzero((scores >= low[k, slot]) & (scores <= self.high[k, slot]))
            if len(chosen):
                if len(chosen) > self.count:
                    least = np.partition(scores[chosen], -self.count)[-self.count]
                    above, tied = chosen[scores[chosen] > least], chosen[scores[chosen] == least]
                    chosen = np.concatenate([above, tied[np.argsort(ids[tied])[: self.count - len(above)]]])
                rows = sorted([*best.get((k, slot), []), *zip((-scores[chosen]).tolist(), ids[chosen].tolist(), strict=True)])[: self.count]
                best[k, slot] = rows
                if len(rows) == self.count:
                    low[k, slot] = -rows[-1][0]


def _clusters(vectors: np.ndarray) -> list[tuple[np.ndarray, float, np.ndarray]]:
    """Group vectors by direction (k-means on the unit sphere), in about as many groups as the root of their number."""
    lengths = np.linalg.norm(vectors, axis=1)
    units = vectors / np.maximum(lengths, 1e-300)[:, None]
    centres = units[np.linspace(0, len(units) - 1, int(len(units) ** 0.5) + 1).astype(int)]
    for _ in range(5):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1), 1e-300)[:, None]
    nearest = (units @ centres.T).argmax(axis=1)
    groups = [(centre, np.flatnonzero(nearest == k)) for k, centre in enumerate(centres)]
    return [(centre, _angles(vectors[rows], lengths[rows], centre).max(), rows) for centre, rows in groups if len(rows)]


def _best(search: Search, candidates: DataFrame) -> DataFrame:
    """The best candidates per anchor and slot, numbered by ``rank``: higher scores first, then smaller ids."""
    shared = candidates.sparkSession.sparkContext.broadcast(search)
    found = candidates.mapInArrow(lambda batches: shared.value.walk(batches), FOUND)
    ordered = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id"))), 1, search.count)
    best = found.groupBy("anchor_id", "slot").agg(ordered.alias("best")).select("anchor_id", "slot", F.posexplode("best").alias("rank", "row"))
    return best.select("anchor_id", "slot", (F.col("rank") + 1).alias("rank"), "row.vec_id", (-F.col("row.order")).alias("score"))


def _matrix(search: Search, rows: pa.Table, fill: float) -> np.ndarray:
    """Scores of a small result by anchor and slot or rank, with ``fill`` where there is none."""
    at = {anchor: k for k, anchor in enumerate(search.ids.tolist())}
    scores = np.full(search.low.shape, fill)
    for anchor, slot, score in zip(*(rows.column(name).to_pylist() for name in ("anchor_id", "slot", "score")), strict=True):
        scores[at[anchor], slot] = score
    return scores


def _certified(search: Search, anchors: DataFrame) -> Search:
    """The same search with the lowest scores that matter, as the anchors alone already prove: few rows reach them."""
    last = _best(search, anchors).where(F.col("rank") == search.count).toArrow()
    return replace(search, low=np.maximum(search.low, _matrix(search, last, -np.inf)))


def _mined(pack: pa.Table, anchors: DataFrame, candidates: DataFrame) -> DataFrame:
    column = pack.column("embedding").combine_chunks()
    vectors = _vectors(column, int(column.value_lengths().to_numpy().max()))
    ids, labels = pack.column("vec_id").to_numpy(), pack.column("label").to_numpy()
    open_ends = np.full((len(ids), 1), np.inf)
    search = Search(ids, labels, vectors, _clusters(vectors), True, POSITIVES, -open_ends, open_ends)
    positives = written(_best(_certified(search, anchors), candidates), "positives")

    slots = np.full((len(ids), POSITIVES), np.nan)
    scores = _matrix(replace(search, low=slots), positives.select("anchor_id", (F.col("rank") - 1).alias("slot"), "score").toArrow(), np.nan)
    low, high = (np.nan_to_num(part, nan=np.inf) for part in (np.ceil(scores * BAND_PERCENT[0] / 100), np.floor(scores * BAND_PERCENT[1] / 100)))
    low[low > high] = np.inf
    search = replace(search, same_label=False, count=NEGATIVES, low=low, high=high)
    negatives = _best(_certified(search, anchors), candidates)
    named = positives.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    joined = named.join(negatives, ["anchor_id", "slot"])
    return joined.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """For every anchor and each of its positives, the closest rows of other labels that are clearly less close.

    ``vectors`` holds ``vec_id`` (unique), ``embedding`` and ``label``. Scores are inner products in units of 1/256 per
    component, rounded down; they have to fit in a long. An anchor's positives are its first 5 other rows of the same
    label; the negatives of a positive are the first 10 rows of other labels with 30 % to 90 % of its score. Higher
    scores come first, and smaller ids among equal ones. Fewer rows are returned where there are fewer.

    Rows with a null id, label or vector, or with a component that is null or not finite, take no part. Vectors of
    different lengths compare as if the shorter one ended in zeros. Other columns are ignored.

    Anchors are searched for in passes of bounded size, each of which reads all candidates once for positives and once
    for negatives. Results are exact: a walk ends only where the bound rules out every further row.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    known = vectors.where("vec_id is not null and label is not null and embedding is not null").where(finite & (F.size("embedding") > 0))
    known = known.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"), is_anchor.alias("is_anchor"))
    anchors = known.where("is_anchor").drop("is_anchor")
    n_anchors, width = anchors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    passes = -(-n_anchors * 8 * (width or 0) // PASS_BYTES)
    ranges = written(anchors.repartitionByRange(max(passes, 1), "vec_id").withColumn("pass", F.spark_partition_id()), "anchors")
    results = []
    for row in ranges.select("pass").distinct().orderBy("pass").collect():
        own = ranges.where(F.col("pass") == row["pass"]).drop("pass")
        results.append(written(_mined(own.toArrow(), own, known.drop("is_anchor")), "hard_negatives"))
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return reduce(DataFrame.union, results) if results else vectors.sparkSession.createDataFrame([], columns)
