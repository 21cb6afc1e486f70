"""Near-duplicate documents: many universal hash minima, banding, exact confirmation, connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.components import connected_components
from fleetpulse.llm.text import mixed, run_hashes, texts_of, word_hashes, written
from fleetpulse.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
# 32 bands of 4 minima miss a pair of similarity 0.75 with a chance of 5 in a million.
BANDS, BAND_ROWS = 32, 4
MINIMA = BANDS * BAND_ROWS
# Equal minima that a pair needs to be confirmed on full sets: 4.5 standard deviations below 0.75.
LIKELY_MINIMA = round(MINIMA * (0.75 - 4.5 * (0.75 * 0.25 / MINIMA) ** 0.5))
# Members of a bucket that one task compares with as many others.
BLOCK = 128

_MULTIPLIERS = (mixed(np.arange(1, MINIMA + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
_OFFSETS = (mixed(np.arange(MINIMA + 1, 2 * MINIMA + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)[:, None]

FEATURES = "doc_id long, n_shingles long, set_id binary, minima array<int>"
SHINGLES = "node long, shingles binary"


def shingle_set(text: bytes | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words; a shorter text is one run, an empty one has none."""
    return np.unique(run_hashes(word_hashes(text), width))


def hash_minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value that each of the universal hash functions (multiply and add modulo 2**32) takes on the set."""
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(MINIMA, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(keys), 512):
        values = keys[start : start + 512] * _MULTIPLIERS
        values += _OFFSETS
        low = np.minimum(low, values.min(axis=1))
    return low.view(np.int32)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, set_ids, minima = [], [], []
        for text in batch.column("text").to_pylist():
            shingles = shingle_set(text)
            sizes.append(len(shingles))
            set_ids.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            minima.append(hash_minima(shingles))
        flat = pa.array(np.concatenate(minima) if minima else np.empty(0, np.int32))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * MINIMA), flat)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(set_ids, pa.binary()), lists],
            ["doc_id", "n_shingles", "set_id", "minima"],
        )


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text).tobytes() for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["node", "shingles"])


def _are_similar(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether two sorted sets share enough of their union."""
    at = np.searchsorted(other, one)
    common = np.count_nonzero(other[np.minimum(at, len(other) - 1)] == one)
    return 100 * common >= SIMILARITY_PERCENT * (len(one) + len(other) - common)


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full sets pass the similarity."""
    for batch in batches:
        keep = []
        for one, other in zip(batch.column("one").to_pylist(), batch.column("other").to_pylist(), strict=True):
            keep.append(_are_similar(np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _shared_buckets(sets: DataFrame) -> DataFrame:
    """Members (``node``) of every bucket that holds several sets, with the bucket's smallest member (``first``)."""
    bands = [F.xxhash64(F.lit(k), F.slice("minima", k * BAND_ROWS + 1, BAND_ROWS)) for k in range(BANDS)]
    members = sets.select("node", F.explode(F.array(*bands)).alias("bucket"))
    first = members.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last")).filter("first < last")
    return written(members.join(written(first.select("bucket", "first"), "buckets"), "bucket"), "buckets")


def _links_to_first(shared: DataFrame, sets: DataFrame, shingles: DataFrame) -> DataFrame:
    """Similar pairs of a set and the smallest member of one of its buckets."""
    pairs = shared.filter("node != first").select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()
    minima = sets.select("node", "minima")
    both = pairs.join(minima.toDF("a", "one"), "a").join(minima.toDF("b", "other"), "b")
    equal = F.aggregate(F.zip_with("one", "other", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    likely = both.filter(equal >= LIKELY_MINIMA).select("a", "b")
    full = likely.join(shingles.toDF("a", "one"), "a").join(shingles.toDF("b", "other"), "b")
    return written(full.mapInArrow(_similar, "a long, b long"), "links")


def _links_between(members: list[tuple[int, int, int, bytes]]) -> Iterator[tuple[int, int]]:
    """Similar pairs (side 0, side 1) that join different components; once joined, components count as one."""
    sets = [np.frombuffer(shingles, np.uint64) for *_, shingles in members]
    side = np.array([member[0] for member in members])
    component = np.array([member[2] for member in members])
    right = np.flatnonzero(side)
    minima = np.stack([hash_minima(x) for x in sets])
    for k in np.flatnonzero(side == 0):
        equal = (minima[right] == minima[k]).sum(axis=1)
        for other in right[np.argsort(-equal, kind="stable")][: np.count_nonzero(equal >= LIKELY_MINIMA)]:
            if component[other] != component[k] and _are_similar(sets[k], sets[other]):
                component[component == component[other]] = component[k]
                yield members[k][1], members[other][1]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = []
        for row in batch.column("members"):
            links += _links_between([tuple(member.values()) for member in row.as_py()])
        yield pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _links_to_others(shared: DataFrame, components: DataFrame, shingles: DataFrame) -> DataFrame:
    """Links between components that still meet in a bucket, enough of them to join all that belong together.

    All members of a bucket outside its largest component are compared with all members of other components, so a
    bucket that has all but come together costs little however large it is. Both sides are dealt out in blocks: no
    task holds more than two of them at a time.
    """
    labelled = shared.join(components, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    parts = labelled.groupBy("bucket", "component").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("who"))
    open_buckets = (
        parts.groupBy("bucket")
        .agg(F.max(F.struct("n", "component")).alias("top"), F.sum("n").alias("n"), F.count("*").alias("parts"), F.bit_xor("who").alias("who"))
        .filter("parts > 1 and n > 2")  # of two members, one is the first
        .groupBy("who", "n", "top")  # buckets with the same members need one comparison
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", F.col("top.component").alias("top"), F.col("n").alias("right"), (F.col("n") - F.col("top.n")).alias("left"))
    )
    rows = labelled.join(written(open_buckets, "buckets"), "bucket").join(shingles, "node")
    blocks = {side: F.ceil(F.col(side) / BLOCK).cast("int") for side in ("left", "right")}
    own = {side: F.pmod(F.xxhash64("node"), blocks[side]).cast("int") for side in ("left", "right")}
    every = {side: F.explode(F.sequence(F.lit(0), blocks[side] - 1)) for side in ("left", "right")}
    member = {side: F.struct(F.lit(k).alias("side"), "node", "component", "shingles").alias("member") for k, side in enumerate(own)}
    left = rows.filter("component != top").select("bucket", member["left"], own["left"].alias("i"), every["right"].alias("j"))
    right = rows.select("bucket", member["right"], own["right"].alias("j"), every["left"].alias("i"))
    comparisons = left.unionByName(right).groupBy("bucket", "i", "j").agg(F.collect_list("member").alias("members"))
    return written(comparisons.select("members").mapInArrow(_compare, "a long, b long"), "links")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per document its shingle count, its group and whether it stays.

    Documents are linked when their sets of distinct five-word shingles (A-Z in lower case) share at least 75 % of
    their union. Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest doc_id reachable over links) and
    ``kept`` (the document is that one).

    Equal sets are folded first. Each remaining set is compared with the smallest member of its buckets; what then
    still lies in several components of one bucket is compared pair by pair, in blocks. Every link rests on the
    full sets.

    Null and empty texts have no shingles and stay alone. A row without doc_id gets the group of its text (null
    if no named document has it) and stays only in the latter case. Repeated rows each get a result. Other
    columns are ignored.
    """
    features = written(texts_of(docs).mapInArrow(_features, FEATURES), "minima")
    known = features.filter("n_shingles > 0 and doc_id is not null")
    sets = written(known.groupBy("set_id").agg(F.min("doc_id").alias("node"), F.min_by("minima", "doc_id").alias("minima")), "sets")
    shared = _shared_buckets(sets)
    nodes = shared.select(F.col("node").alias("doc_id")).distinct()
    shingles = written(texts_of(docs).join(nodes, "doc_id", "left_semi").mapInArrow(_shingles, SHINGLES), "shingles")
    links = _links_to_first(shared, sets, shingles)
    components = connected_components(links)
    more = _links_to_others(shared, components, shingles)
    if not more.isEmpty():
        components = connected_components(links.union(more))

    groups = sets.join(components, "node", "left").select("set_id", F.coalesce("component", "node").alias("component_id"))
    return features.join(groups, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents"))
