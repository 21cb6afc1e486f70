"""Removal of repeated passages: winnowed line hashes find where two texts meet, and the match is followed word by word.

Copies break their lines in other places, so texts are cut into lines anew where their content says so: after a
sentence, and before certain words for the sake of texts without sentences. White space, empty lines and the case of
A-Z never count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.repeats import without_repeats
from fleetpulse.llm.text import JoinedTexts, TextHashes, text_groups, texts_of, written
from fleetpulse.sources.tables import read_table

# Only repeated passages of at least this many words are removed.
RUN_WORDS = 50
# A line has at least this many words, and begins at the latest after so many without a border: a passage of 50 words
# is sure to hold a whole line.
LINE_WORDS = 16
SENTENCE_ENDS = np.isin(np.arange(256), list(b".!?"))
# One word in so many begins a line wherever it stands.
WORD_BORDERS = 4
# Words of the other text that are sent along past the outermost lines that two texts share.
REACH = 250

_LINE_REST = re.compile(rb"[ \t\x0b\x0c\r]*\n?")
_SPACES = re.compile(rb"[ \t\x0b\x0c]*")


def line_hashes(codes: np.ndarray, stops: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and hash of every line. A new one begins at each border, so lines overlap."""
    border = words % np.uint64(WORD_BORDERS) == 0
    border[1:] |= SENTENCE_ENDS[codes[stops[:-1] - 1]]
    so_far = np.cumsum(border)
    late = np.zeros(len(words), bool)
    late[LINE_WORDS:] = so_far[LINE_WORDS - 1 : -1] == np.append(0, so_far[: -LINE_WORDS - 1])
    late &= ~border
    borders = np.flatnonzero(border | late)
    next_border = np.searchsorted(borders, borders + LINE_WORDS)
    begins, ends = borders[next_border < len(borders)], borders[next_border[next_border < len(borders)]]
    # Whether a late border is one may depend on words before a passage, so the lines of others come first.
    return begins, ends, TextHashes(words).of(begins, ends) >> np.uint64(1) | late[begins].astype(np.uint64) << np.uint64(63)


def fingerprints(begins: np.ndarray, ends: np.ndarray, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which lines have the smallest hash of all lines within some passage of ``RUN_WORDS`` words, its outermost words aside.

    A passage lies within one text; ``bounds`` has the first word of each text and the end of the last.
    """
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    passages = np.concatenate([bounds[:-1], begins, ends - RUN_WORDS + 1])
    passages = passages[(passages >= 0) & (passages <= len(text_of) - RUN_WORDS)]
    passages = passages[text_of[passages] == text_of[passages + RUN_WORDS - 1]]
    first, last = np.searchsorted(begins, passages + 1), np.searchsorted(ends, passages + RUN_WORDS - 1, side="right")
    first, last = first[last > first], last[last > first]
    chosen = np.zeros(len(hashes), bool)
    # The smallest of 1, 2, 4 ... lines from each one on; two of these make up any passage.
    least, level, width = np.arange(len(hashes)), np.log2(last - first).astype(int), 1
    for k in range(level.max(initial=-1) + 1):
        if k:
            one, other = least[:-width], least[width:]
            least, width = np.where(hashes[one] <= hashes[other], one, other), 2 * width
        at = level == k
        one, other = least[first[at]], least[last[at] - width]
        chosen[np.where(hashes[one] <= hashes[other], one, other)] = True
    return chosen


def text_prints(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """The lines that stand for some texts, as their hashes, first words and number per text; and every text's word codes."""
    joined = JoinedTexts(texts)
    begins, ends, hashes = line_hashes(joined.codes, joined.stops, joined.hashes)
    chosen = fingerprints(begins, ends, hashes, joined.bounds)
    begins, hashes, short = begins[chosen], hashes[chosen], word_codes(joined.hashes)
    edges = np.searchsorted(begins, joined.bounds)
    at = begins - np.repeat(joined.bounds[:-1], np.diff(edges))
    return hashes.view(np.int64), at, np.diff(edges), [short[a:b].tobytes() for a, b in pairwise(joined.bounds)]


def word_codes(hashes: np.ndarray) -> np.ndarray:
    """Words as 16-bit numbers, enough to tell where two matching texts part."""
    return hashes.astype("<u2")


def _prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = 0
        for texts in text_groups(batch.column("text")):
            hashes, at, sizes, codes = text_prints(texts)
            lines = pa.StructArray.from_arrays([pa.array(hashes), pa.array(at.astype(np.int32))], ["line", "at"])
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), lines)
            columns = [batch.column("doc_id").slice(row, len(texts)), lists, pa.array(codes, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lines", "codes"])
            row += len(texts)


def _equal_items(one: np.ndarray, other: np.ndarray) -> int:
    """How many items agree before the first that differ."""
    size, at, step = min(len(one), len(other)), 0, 64
    while at < size:
        end = min(at + step, size)
        differ = one[at:end] != other[at:end]
        if differ.any():
            return at + int(differ.argmax())
        at, step = end, 2 * step
    return size


def matching_runs(words: np.ndarray, other: np.ndarray, meets: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    """Passages of ``words`` that ``other`` holds too.

    ``meets`` gives the places where both have the same line, in order. Each is followed in both directions, unless it
    lies in a passage found before and cannot make that any longer.
    """

    def equal(k: int, shift: int) -> bool:
        return 0 <= k < len(words) and 0 <= k - shift < len(other) and words[k] == other[k - shift]

    runs: list[tuple[int, int]] = []
    left = right = 0
    for at, there in meets:
        if left <= at < right and not equal(left - 1, at - there) and not equal(right, at - there):
            continue
        start = at - _equal_items(words[:at][::-1], other[:there][::-1])
        end = at + _equal_items(words[at:], other[there:])
        runs.append((start, end))
        if end - start >= RUN_WORDS:
            left, right = (min(left, start), max(right, end)) if start <= right and left <= end else (start, end)
    return runs


def cut_runs(text: bytes, found: pa.ListScalar) -> tuple[bytes, int, int, list[int]]:
    """The text without the passages that it repeats.

    Also returns the number of words removed, those in all matches of a line or more, and the sources of what was removed.
    """
    if not found.is_valid:
        return text, 0, 0, []
    joined, matches = JoinedTexts([text]), found.values
    starts, stops, short = joined.starts, joined.stops, word_codes(joined.hashes)
    gone, sources = np.zeros(len(short) + 2, bool), []
    shared = gone.copy()
    for k, source in enumerate(matches.field("source").to_pylist()):
        other, begin = np.frombuffer(matches.field("codes")[k].as_py(), "<u2"), matches.field("begin")[k].as_py()
        at, there = (matches.field(name)[k].values.to_numpy() for name in ("at", "there"))
        for start, end in matching_runs(short, other, zip(at.tolist(), (there - begin).tolist(), strict=True)):
            shared[start + 1 : end + 1] = True
            if end - start >= RUN_WORDS:
                gone[start + 1 : end + 1] = True
                sources.append(source)
    edges = np.flatnonzero(gone[1:] != gone[:-1])
    left, at = [], 0
    for first, end in zip(edges[::2], edges[1::2], strict=True):
        start, stop = int(starts[first]), int(stops[end - 1])
        line = text.rfind(b"\n", 0, start) + 1
        # Whole lines go with their line end; a line of which the beginning stays keeps it.
        whole = line >= at and (first == 0 or stops[first - 1] <= line)
        left.append(text[at : line if whole else start])
        at = (_LINE_REST if whole else _SPACES).match(text, stop).end()
    left.append(text[at:])
    return b"".join(left), int(gone.sum()), int(shared.sum()), sources


def shared_lines(prints: DataFrame) -> DataFrame:
    """Where a document (``doc_id``) has lines that an earlier document, or earlier text of its own, holds first.

    Per document and ``source``: the words where these lines begin in the one (``at``) and in the other (``there``).
    """
    places = prints.select("doc_id", F.explode("lines").alias("line")).select("line.line", F.struct("doc_id", "line.at").alias("place"))
    first = places.groupBy("line").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last")
    later = places.join(written(first.select("line", "first"), "first_lines"), "line").where("first < place")
    meets = F.array_sort(F.collect_list(F.struct("place.at", F.col("first.at").alias("there"))))
    pairs = later.groupBy(F.col("place.doc_id").alias("doc_id"), F.col("first.doc_id").alias("source")).agg(meets.alias("meets"))
    return written(pairs.select("doc_id", "source", F.col("meets.at").alias("at"), F.col("meets.there").alias("there")), "shared_lines")


def dedup_lines(docs: DataFrame) -> DataFrame:
    """Delete every passage of 50 words or more that an earlier document (by doc_id) or earlier text of its own holds.

    Of the lines within any 50 words, the one with the smallest hash is a fingerprint, so texts that share a passage
    share a fingerprint. It leads to the document that has it first; from there the match is followed word by word in
    both directions, and removed if this one document holds 50 words of it in a row. A passage may start and end anywhere.

    Returns ``docs`` with the remaining texts, ``removed_words``, ``shared_words`` (in matches of 16 words or more, those
    removed included) and ``repeats_of`` (documents that hold the removed passages). Null and empty texts and rows without doc_id stay as they are; rows that share a doc_id count as one
    document. Columns of ``docs`` with the names of new ones are replaced, all others pass through.
    """
    texts = texts_of(docs).where("doc_id is not null")
    begin = F.greatest(F.array_min("there") - REACH, F.lit(0))
    prints = written(texts.mapInArrow(_prints, "doc_id long, lines array<struct<line:long,at:int>>, codes binary"), "lines")
    pairs = shared_lines(prints).select("*", begin.alias("begin"), (F.array_max("there") + REACH).alias("end"))
    joined = pairs.join(prints.select(F.col("doc_id").alias("source"), "codes"), "source")
    part = F.expr("substring(codes, 2 * begin + 1, 2 * (end - begin))").alias("codes")
    found = joined.select("doc_id", F.struct("source", "begin", part, "at", "there").alias("match"))
    return without_repeats(docs, found.groupBy("doc_id").agg(F.collect_list("match").alias("found")), cut_runs)


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without passages that repeat earlier text."""
    return dedup_lines(read_table(spark, base_dir, "documents"))
