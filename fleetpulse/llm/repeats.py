"""Passages that an earlier document already holds, found by the hashes of their parts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.text import written


def first_holders(parts: DataFrame) -> DataFrame:
    """``part -> first``: the smallest doc_id that holds a part, for parts of several documents.

    ``parts`` has the columns ``doc_id`` and ``part``. The result is written out: joins with it then read plain
    tables on both sides, whose skewed partitions Spark can split.
    """
    holders = parts.groupBy("part").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    return written(holders.filter("first < last").select("part", "first"), "repeats")


def parts_seen_before(parts: DataFrame) -> DataFrame:
    """What was ``found`` per document: the parts that a document with a smaller id holds, and the first of those (``sources``)."""
    later = parts.join(first_holders(parts), "part").filter("first < doc_id")
    return later.groupBy("doc_id").agg(F.struct(F.collect_list("part").alias("parts"), F.collect_set("first").alias("sources")).alias("found"))


def without_repeats(docs: DataFrame, seen: DataFrame, cut: Callable[[bytes, pa.Scalar], tuple[bytes, int, int, list[int]]]) -> DataFrame:
    """``docs`` with shortened texts, and the columns ``removed_words``, ``shared_words`` and ``repeats_of`` (sorted doc_ids).

    ``seen`` holds what was ``found`` for a ``doc_id``. ``cut`` takes a text and this value (or null), and returns what is
    left of the text, how many words went, how many earlier texts hold, too short matches included, and the documents
    that hold what went.
    Columns of ``docs`` that have the new names are replaced; all others pass through.
    """
    added = ["removed_words", "shared_words", "repeats_of"]
    others = [name for name in docs.columns if name not in {"text", *added}]
    rows = docs.select(F.struct(*others).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("text"), batch.column("found"), strict=True)
            results = [cut(text.as_py(), found) if text.is_valid else (None, 0, 0, []) for text, found in pairs]
            columns = zip(*((*result[:3], sorted(set(result[3]))) for result in results), strict=True) if results else ([],) * 4
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
            arrays = [pa.array(values, kind) for values, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *arrays], ["row", "text", *added])

    joined = rows.join(seen, "doc_id", "left").select("row", "text", "found")
    schema = f"row {rows.schema['row'].dataType.simpleString()}, text binary, removed_words long, shared_words long, repeats_of array<long>"
    cleaned = joined.mapInArrow(run, schema).withColumn("text", F.col("text").cast("string"))
    columns = {name: F.col("row")[name] for name in others} | {name: F.col(name) for name in ["text", *added]}
    order = [name for name in docs.columns if name not in added] + [*added]
    return cleaned.select(*(columns[name].alias(name) for name in order))
