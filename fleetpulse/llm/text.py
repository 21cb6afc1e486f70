"""Words of texts and stable hashes of them, shared by the text operators.

Texts travel to Python as UTF-8 bytes, where ``bytes.lower`` changes A-Z only,
and are read as arrays of byte values: no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.storage import scratch_path

# The space and the characters 9 to 13 end a word.
SPACES = np.zeros(256, bool)
SPACES[[32, *range(9, 14)]] = True
# For words without punctuation: everything but digits, lower-case letters and non-ASCII characters ends one.
PUNCTUATION = np.ones(256, bool)
PUNCTUATION[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

# Text that is hashed at once; this takes about 50 times as much memory.
PIECE_BYTES = 1_000_000


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a table in the shared scratch folder: computed once, with a short lineage that survives lost executors."""
    spark: SparkSession = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def texts_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` (as UTF-8 bytes) of a table of documents, whatever other columns it has."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every run of ``width`` consecutive items (one for the whole sequence if it is shorter)."""
    width = min(width, len(hashes))
    if not width:
        return hashes
    total = np.zeros(len(hashes) - width + 1, np.uint64)
    for k in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[k : len(hashes) - width + 1 + k]
    return mixed(total + np.uint64(width))


class TextHashes:
    """Hashes of byte ranges of one text, each at the cost of a few array look-ups.

    The hash of a range is a polynomial in its bytes modulo 2**64, taken from running sums; equal ranges of any
    texts have equal hashes.
    """

    _BASE = 0xD6E8FEB86659FD93
    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, codes: np.ndarray):
        cls = type(self)
        if len(cls._powers) < len(codes):
            size = np.full(max(2 * len(codes), 1 << 16), 1, np.uint64)
            cls._powers, cls._inverses = size.copy(), size
            cls._powers[1:], cls._inverses[1:] = self._BASE, pow(self._BASE, -1, 1 << 64)
            np.multiply.accumulate(cls._powers, out=cls._powers)
            np.multiply.accumulate(cls._inverses, out=cls._inverses)
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes + np.uint64(1)) * cls._powers[: len(codes)], out=self._sums[1:])

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mixed((self._sums[stops] - self._sums[starts]) * self._inverses[starts])


def byte_codes(text: bytes | None) -> np.ndarray:
    """Byte values of a text with A-Z in lower case; none for a null text."""
    return np.frombuffer((text or b"").lower(), np.uint8)


def word_ranges(codes: np.ndarray, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; ``separators`` tells for each byte value whether it ends one."""
    inside = np.zeros(len(codes) + 2, bool)
    np.logical_not(separators[codes], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def range_hashes(codes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The hash of every range, for ranges in order that do not overlap; long texts are hashed piece by piece."""
    hashes, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        first = starts[at]
        end = max(at + 1, int(np.searchsorted(stops, first + PIECE_BYTES, side="right")))
        hashes[at:end] = TextHashes(codes[first : stops[end - 1]]).of(starts[at:end] - first, stops[at:end] - first)
        at = end
    return hashes


def word_hashes(text: bytes | None, separators: np.ndarray = SPACES) -> np.ndarray:
    """One hash per word of the text, in order, regardless of the case of A-Z."""
    codes = byte_codes(text)
    return range_hashes(codes, *word_ranges(codes, separators))


class JoinedTexts:
    """The words of several texts, read together: ``codes`` of all bytes, and ``starts``, ``stops`` and ``hashes`` of all words.

    The words of text k are those from ``bounds[k]`` up to ``bounds[k + 1]``.
    """

    def __init__(self, texts: list[bytes | None]):
        self.codes = byte_codes(b"\n".join(text or b"" for text in texts))
        self.starts, self.stops = word_ranges(self.codes)
        self.hashes = range_hashes(self.codes, self.starts, self.stops)
        offsets = np.cumsum([0, *(len(text or b"") + 1 for text in texts)])
        self.bounds = np.searchsorted(self.starts, offsets)


def text_groups(column: pa.Array) -> Iterator[list[bytes | None]]:
    """The texts of a column in groups of bounded size; a longer text is a group of its own."""
    group, size = [], 0
    for text in column:
        text = text.as_py()
        if group and size + len(text or b"") > PIECE_BYTES:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text or b"")
    if group:
        yield group
