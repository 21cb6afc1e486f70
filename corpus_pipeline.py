"""Clean a corpus for language-model training, stage by stage.

Each stage takes what the one before it kept and returns documents in the same columns; the last one returns
tokens. A stage's result is written to the shared scratch folder and read back as the next one's input, so a
lost executor costs at most one stage.

Every stage needs ``doc_id`` and ``text`` and passes other columns on. Documents without text stay. Stages that drop
documents name them by ``doc_id``: rows without one stay, and rows that share one go together.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.decontamination import contamination_report
from fleetpulse.llm.line_dedup import dedup_lines
from fleetpulse.llm.near_duplicates import near_duplicate_groups
from fleetpulse.llm.text import written
from fleetpulse.llm.tokenization import VOCABULARY_FILE, encode_documents
from fleetpulse.llm.toxicity import THRESHOLD, fit_toxicity, toxicity_scores
from fleetpulse.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with a toxicity score below the threshold."""
    scores = toxicity_scores(docs, fit_toxicity(docs, read_table(spark, base_dir, "labels")))
    return docs.join(scores.filter(F.col("score") >= THRESHOLD).select("doc_id"), "doc_id", "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the passages that repeat earlier text.

    A document that would be cut goes as a whole if it shares most of its words with earlier text: what is left of a near
    copy would be scraps that no longer resemble the original. A column ``n_chars`` follows the text.
    """
    others = [name for name in docs.columns if name not in {"text", "doc_id"}] or [F.lit(None).alias("none")]
    cleaned = dedup_lines(docs.select("doc_id", "text", F.struct(*others).alias("row")))
    n_words = F.regexp_count("text", F.lit(WORD)) + F.col("removed_words")
    kept = cleaned.where(F.when(F.col("removed_words") > 0, 2 * F.col("shared_words") <= n_words).otherwise(True))
    length = F.when(F.col("removed_words") > 0, F.length("text")).otherwise(F.col("row")["n_chars"] if "n_chars" in docs.columns else None)
    changed = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": length}
    return kept.select(*((changed[name] if name in changed else F.col("row")[name]).cast(docs.schema[name].dataType).alias(name) for name in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return docs.join(near_duplicate_groups(docs).filter("not kept").select("doc_id"), "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in which benchmark items cover less than one word in twenty."""
    report = contamination_report(docs, read_table(spark, base_dir, "benchmark"))
    return docs.join(report.filter("contaminated").select("doc_id"), "doc_id", "left_anti")


def tokenize(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each document (little-endian unsigned 32-bit integers), their number, and the text they decode to."""
    encoded = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids", F.col("decoded").alias("text"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name)
    return docs
