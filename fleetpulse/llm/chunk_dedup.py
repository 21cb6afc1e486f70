"""Removal of repeated passages, found by content-defined chunks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.repeats import parts_seen_before, without_repeats
from fleetpulse.llm.text import SPACES, TextHashes, mixed, texts_of, word_ranges, written
from fleetpulse.sources.tables import read_table

# Mean distance of chunk borders. A repeated passage of 50 words holds about seven of them.
CHUNK_BYTES = 40
# Every run of this many words has a border.
BORDER_WORDS = 8
# Repeated chunks are removed in unbroken runs of at least this many words, together with the words in the bytes before
# that a border depends on: so many does a repeated passage of 50 words have between its outermost borders.
RUN_WORDS = 50 - 2 * BORDER_WORDS
GEAR_BYTES = 32

_GEAR = (mixed(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def _smallest(hashes: np.ndarray) -> np.ndarray:
    """Whether each item is the smallest of some ``BORDER_WORDS`` consecutive ones."""
    chosen = np.zeros(len(hashes), bool)
    if len(hashes) >= BORDER_WORDS:
        windows = np.lib.stride_tricks.sliding_window_view(hashes, BORDER_WORDS)
        # The last of equal ones, as seen from the reversed window.
        chosen[np.arange(len(windows)) + BORDER_WORDS - 1 - windows[:, ::-1].argmin(axis=1)] = True
    return chosen


def chunk_borders(codes: np.ndarray) -> np.ndarray:
    """Borders of the chunks of a text, its start and end included.

    A gear hash rolls over the last 32 bytes; where it falls below a threshold, the chunk ends with the word. Of eight
    words without such a place, the one with the smallest hash ends a chunk. Borders depend on nearby text only, so
    text inserted earlier does not move them.
    """
    rolling = _GEAR[codes]
    for step in (1, 2, 4, 8, 16):
        moved = rolling.copy()
        moved[step:] += rolling[:-step] << np.uint32(step)
        rolling = moved
    spaces = np.flatnonzero(SPACES[codes]) + 1
    if not len(spaces):
        return np.unique([0, len(codes)])
    starts = np.concatenate([[0], spaces[:-1]])
    least = np.minimum.reduceat(rolling[: spaces[-1]], starts)
    word = spaces - starts > 1
    borders = [spaces[least < 2**32 // CHUNK_BYTES], spaces[word][_smallest(least[word])]]
    return np.unique(np.concatenate([[0], *borders, [len(codes)]]))


def chunk_digests(codes: np.ndarray, borders: np.ndarray) -> np.ndarray:
    return TextHashes(codes).of(borders[:-1], borders[1:]).view(np.int64)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = (np.frombuffer(text or b"", np.uint8) for text in batch.column("text").to_pylist())
        digests = [np.unique(chunk_digests(codes, chunk_borders(codes))) for codes in texts]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(digests, pa.list_(pa.int64()))], ["doc_id", "chunks"])


def cut_chunks(text: bytes, seen: np.ndarray) -> tuple[bytes, int, int]:
    """The text without runs of chunks that were seen before, in earlier documents or further up in this one.

    Also returns the words removed and those of all chunks seen before.
    """
    codes = np.frombuffer(text, np.uint8)
    borders = chunk_borders(codes)
    digests = chunk_digests(codes, borders)
    repeated = np.ones(len(digests), bool)
    repeated[np.unique(digests, return_index=True)[1]] = False
    repeated |= np.isin(digests, seen)
    words = word_ranges(codes)[0]
    left, at, removed, shared = [], 0, 0, 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], repeated, [False]])))
    for start, stop in zip(borders[edges[::2]].tolist(), borders[edges[1::2]].tolist(), strict=True):
        before, first, last = np.searchsorted(words, [start - GEAR_BYTES, start, stop])
        shared += int(last - first)
        if last - before >= RUN_WORDS:
            left.append(text[at:start])
            at, removed = stop, removed + int(last - first)
    return b"".join([*left, text[at:]]), removed, shared


def _cut(text: bytes, found: pa.StructScalar) -> tuple[bytes, int, int, list[int]]:
    seen = found.as_py() or {"parts": [], "sources": []}
    return *cut_chunks(text, np.array(seen["parts"], np.int64)), seen["sources"]


def dedup_chunks(docs: DataFrame) -> DataFrame:
    """Delete passages that an earlier document (by doc_id) or earlier text of the same document holds.

    Texts are cut into chunks at borders that their content defines, and chunks are compared by digest: the first
    holder keeps a chunk, later runs of such chunks go. Words stay whole.

    Returns ``docs`` with the remaining texts, ``removed_words``, ``shared_words`` (in repeated chunks, short runs
    included) and ``repeats_of`` (documents that hold repeated chunks first). Null and empty texts stay as they are. Rows without doc_id are cleared of their own repeats only;
    rows that share a doc_id count as one document.
    """
    texts = texts_of(docs).filter("doc_id is not null")
    chunks = written(texts.mapInArrow(_digests, "doc_id long, chunks array<long>"), "chunks")
    return without_repeats(docs, parts_seen_before(chunks.select("doc_id", F.explode("chunks").alias("part"))), _cut)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without passages that repeat earlier text."""
    return dedup_chunks(read_table(spark, base_dir, "documents"))
