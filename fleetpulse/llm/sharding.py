"""Reproducible shuffle of documents into shards: a Feistel permutation of global row numbers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm.text import mixed
from fleetpulse.sources.tables import read_table

SHARDS = 24
ROUNDS = 6
# Rows numbered by one task: global numbers are a range's offset plus the place within it.
RANGE_ROWS = 20_000
# Bytes that a stored document takes besides its text.
OVERHEAD_BYTES = 8


def permuted(numbers: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """A permutation of 0 .. size - 1, computed for each number on its own.

    A Feistel network permutes the next power of four; numbers that it moves beyond ``size`` walk on along their
    cycle until they come back.
    """
    half = np.uint64(max(1, ((max(size, 2) - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    result = numbers.astype(np.uint64)
    moving = np.arange(len(result))
    while len(moving):
        left, right = result[moving] >> half, result[moving] & mask
        for k in range(ROUNDS):
            left, right = right, left ^ (mixed(right + (np.uint64(seed * ROUNDS + k + 1) << np.uint64(33))) & mask)
        result[moving] = left << half | right
        moving = moving[result[moving] >= size]
    return result.astype(np.int64)


def numbered(rows: DataFrame, size: int) -> DataFrame:
    """``rows`` with a gapless global ``number`` from 0, the same in every run.

    Rows are spread over ranges by a hash of their doc_id; only the ranges' sizes meet in one place.
    """
    ranged = rows.withColumn("range", F.pmod(F.xxhash64("doc_id"), F.lit(1 + size // RANGE_ROWS)))
    before = F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = ranged.groupBy("range").agg(F.count("*").alias("n")).select("range", F.coalesce(before, F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("range").orderBy("doc_id", "text_crc32", "size"))
    return ranged.withColumn("place", place).join(offsets, "range").withColumn("number", F.col("offset") + F.col("place") - 1).drop("range", "place", "offset")


def shuffled_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Deal all documents into shards whose row counts differ by one at most, in a shuffled order.

    Shard and slot follow from a document's permuted global row number alone. Returns ``doc_id``, ``size`` (UTF-8
    bytes of the text plus 8), ``text_crc32``, ``law`` (``rows``), ``shard``, ``slot`` (gapless from 0) and
    ``grown_shard`` (null: a further shard would deal all rows anew). A null text counts as no bytes; repeated rows
    get a place each. doc_id must not repeat without bound, since rows that share it are numbered together.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + OVERHEAD_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    size = docs.count()

    @F.pandas_udf("long")
    def shuffled(number: pd.Series) -> pd.Series:
        return pd.Series(permuted(number.to_numpy(), size, seed))

    dealt = numbered(rows, size).withColumn("number", shuffled("number"))
    return dealt.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        (F.col("number") % shards).cast("int").alias("shard"),
        F.floor(F.col("number") / shards).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of all documents."""
    return shuffled_shards(read_table(spark, base_dir, "documents"))
