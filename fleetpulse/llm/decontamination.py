"""Benchmark decontamination: a full-text index per shard of documents, searched for every window of the benchmark."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.text import PUNCTUATION, texts_of, word_hashes, written
from fleetpulse.sources.tables import read_table

WINDOW_WORDS = 13
# Benchmark text that is searched for in one pass; a larger benchmark takes more passes.
PASS_BYTES = 16_000_000
# Indexed words after which a shard is closed (a longer document is a shard of its own).
SHARD_WORDS = 1_000_000
# Every so many-th text position is kept with the index, to bound the steps that locate an occurrence.
SAMPLE_EVERY = 16

HITS = "array<struct<first:int,stop:int>>"
FOUND = f"doc_id long, n_words long, hits {HITS}, items array<string>"


class WaveletTree:
    """Counts any symbol in any prefix of a sequence, one bit of the symbol per level."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.ones, self.zeros = [], []
        for bit in reversed(range(bits)):
            high = (symbols >> bit & 1).astype(bool)
            self.ones.append(np.concatenate([[0], np.cumsum(high, dtype=np.int32)]))
            self.zeros.append(len(symbols) - int(self.ones[-1][-1]))
            symbols = np.concatenate([symbols[~high], symbols[high]])

    def rank(self, symbol: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before position ``stop``."""
        start = np.zeros_like(stop)
        for level, (ones, zeros) in enumerate(zip(self.ones, self.zeros, strict=True)):
            high = (symbol >> (len(self.ones) - 1 - level) & 1).astype(bool)
            start = np.where(high, zeros + ones[start], start - ones[start])
            stop = np.where(high, zeros + ones[stop], stop - ones[stop])
        return stop - start


class FullTextIndex:
    """FM-index of a text of symbols from 1 on, in which 0 separates passages."""

    def __init__(self, text: np.ndarray, n_symbols: int):
        order = self._suffix_order(text)
        self.last = text[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_symbols + 1))])
        self.tree = WaveletTree(self.last, int(n_symbols).bit_length())
        # The first word of a passage is always kept, so that no step of locate() crosses a separator.
        kept = (order % SAMPLE_EVERY == 0) | (self.last == 0)
        self.kept, self.positions = kept, order[kept]
        self.kept_before = np.cumsum(kept) - kept

    @staticmethod
    def _suffix_order(text: np.ndarray) -> np.ndarray:
        """Sort all suffixes by doubling the compared length; separators differ from each other."""
        breaks = text == 0
        rank = np.where(breaks, np.cumsum(breaks), text.astype(np.int64) + np.count_nonzero(breaks))
        step = 1
        while True:
            after = np.zeros_like(rank)
            after[:-step] = rank[step:]
            key = rank * (rank.max() + 1) + after
            order = np.argsort(key, kind="stable")
            new = np.ones(len(text), np.int64)
            new[1:] = key[order[1:]] != key[order[:-1]]
            rank[order] = np.cumsum(new)
            if rank.max() == len(text) or step >= len(text):
                return order
            step *= 2

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that start with each phrase; rows are filled with -1 on the left."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last), np.int64)
        for symbols in phrases.T[::-1]:
            live = np.flatnonzero((symbols > 0) & (low < high))
            symbol = symbols[live]
            low[live] = self.before[symbol] + self.tree.rank(symbol, low[live])
            high[live] = self.before[symbol] + self.tree.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, by stepping back to the nearest kept position."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(open_rows := np.flatnonzero(~self.kept[rows])):
            symbol = self.last[rows[open_rows]]
            rows[open_rows] = self.before[symbol] + self.tree.rank(symbol, rows[open_rows])
            steps[open_rows] += 1
        return self.positions[self.kept_before[rows]] + steps


class Phrases:
    """Windows of the benchmark items as rows of word numbers."""

    def __init__(self, items: list[tuple[str, bytes]]):
        hashes = [word_hashes(text, PUNCTUATION) for _, text in items]
        self.words = np.unique(np.concatenate([np.empty(0, np.uint64), *hashes]))
        windows, self.items = [np.empty((0, WINDOW_WORDS), np.int32)], []
        for (item, _), words in zip(items, hashes, strict=True):
            numbers = np.searchsorted(self.words, words) + 1
            width = min(WINDOW_WORDS, len(words))
            if width:
                own = np.full((len(words) - width + 1, WINDOW_WORDS), -1, np.int32)
                own[:, WINDOW_WORDS - width :] = np.lib.stride_tricks.sliding_window_view(numbers, width)
                windows.append(own)
                self.items += [item] * len(own)
        self.windows = np.concatenate(windows)
        self.widths = (self.windows > 0).sum(axis=1)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Word numbers of a document; 0 for words that no benchmark item holds."""
        at = np.searchsorted(self.words, hashes)
        at[at == len(self.words)] = 0
        return np.where(self.words[at] == hashes, at + 1, 0).astype(np.int32)

    def occurrences(self, texts: list[np.ndarray]) -> Iterator[tuple[int, int, int]]:
        """(text, first word, window) of every occurrence in a shard of numbered texts.

        Only passages made of benchmark words, and at least as long as the shortest window, are indexed: no
        occurrence can lie outside them.
        """
        shard, starts, origins = [np.zeros(1, np.int32)], [], []
        size = 1
        for k, numbers in enumerate(texts):
            gaps = np.flatnonzero(np.concatenate([[True], numbers == 0, [True]]))
            for gap in np.flatnonzero(np.diff(gaps) > self.widths.min()):
                first, stop = gaps[gap], gaps[gap + 1] - 1
                shard += [numbers[first:stop], np.zeros(1, np.int32)]
                starts.append(size)
                origins.append((k, first))
                size += stop - first + 1
        if not starts:
            return
        index = FullTextIndex(np.concatenate(shard), len(self.words))
        low, high = index.search(self.windows)
        counts = high - low
        window = np.repeat(np.arange(len(low)), counts)
        rows = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        positions = index.locate(rows)
        passage = np.searchsorted(starts, positions, side="right") - 1
        origins = np.array(origins)[passage]
        yield from zip(origins[:, 0].tolist(), (origins[:, 1] + positions - np.array(starts)[passage]).tolist(), window.tolist(), strict=True)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans (first, stop) joined where they touch or overlap, in order."""
    joined: list[tuple[int, int]] = []
    for first, stop in sorted(spans):
        if joined and first <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(joined[-1][1], stop))
        else:
            joined.append((first, stop))
    return joined


def _search(phrases, with_text: bool):
    """A pass over documents that adds the hits and items of one broadcast set of phrases."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sought: Phrases = phrases.value
        for batch in batches:
            hashes = (word_hashes(text, PUNCTUATION) for text in batch.column("text").to_pylist())
            texts, sizes, size, base = [], [], 0, 0
            hits = [[tuple(span.values()) for span in spans] for spans in batch.column("hits").to_pylist()]
            items = [set(names) for names in batch.column("items").to_pylist()]

            def close(texts: list[np.ndarray], base: int, hits=hits, items=items) -> None:
                for text, first, window in sought.occurrences(texts) if len(sought.items) else ():
                    hits[base + text].append((first, first + int(sought.widths[window])))
                    items[base + text].add(sought.items[window])

            for words in hashes:
                texts.append(sought.numbers(words) if len(sought.items) else np.empty(0, np.int32))
                sizes.append(len(words))
                size += np.count_nonzero(texts[-1])
                if size >= SHARD_WORDS:
                    close(texts, base)
                    texts, size, base = [], 0, len(sizes)
            close(texts, base)
            spans = [[{"first": a, "stop": b} for a, b in merged(x)] for x in hits]
            columns = {
                "doc_id": batch.column("doc_id"),
                "n_words": pa.array(sizes, pa.int64()),
                "hits": pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("stop", pa.int32())]))),
                "items": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
            }
            yield pa.RecordBatch.from_pydict(columns | ({"text": batch.column("text")} if with_text else {}))

    return run


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where benchmark items occur in documents.

    Both texts are read as words (digits, letters, non-ASCII characters; A-Z in lower case). An item occurs where
    13 of its consecutive words do, or all of them if it has fewer. Returns per document ``doc_id``, ``n_words``,
    ``hits`` (merged word ranges that occurrences cover) and ``items`` (sorted ids of the items that occur).

    The benchmark is broadcast in passes of at most ``PASS_BYTES`` of text. Null texts and texts without words have
    no hits; items without words or id never occur. Repeated rows each get a result. Other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    texts = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text")).dropna()
    passes = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES
    found = texts_of(docs).select("*", F.expr(f"cast(array() as {HITS}) as hits"), F.expr("cast(array() as array<string>) as items"))
    for k in range(passes):
        part = texts.filter(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k)
        phrases = context.broadcast(Phrases([tuple(row) for row in part.collect()]))
        if k + 1 < passes:
            found = written(found.mapInArrow(_search(phrases, True), f"{FOUND}, text binary"), "hits")
    return found.mapInArrow(_search(phrases, False), FOUND)


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document how many of its words benchmark items cover, and whether that makes it contaminated.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurrence), ``n_items``, ``items_sha256`` (of the
    comma-joined item ids) and ``contaminated``: at least one word in twenty is hit.
    """
    found = benchmark_hits(docs, benchmark)
    covered = F.aggregate("hits", F.lit(0).cast("long"), lambda n, span: n + span["stop"] - span["first"])
    return found.select(
        "doc_id",
        "n_words",
        covered.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark contamination of all documents."""
    return contamination_report(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
