"""Byte-level BPE for many texts at once, by replaying all merges in rank order over their distinct words.

A task reads its share of the corpus chunk by chunk. Texts become sequences of word numbers; the distinct words are
merged together: an inverted index leads from each token pair to the word positions that hold it, so every merge
touches only these and their neighbours. Each document then looks up the tokens of its words. Nothing is shuffled.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from heapq import heappop, heappush
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.text import texts_of
from fleetpulse.llm.tokenization import split_pieces
from fleetpulse.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Text whose words are merged together. A longer text is a chunk of its own.
CHUNK_BYTES = 12_000_000
# Longer texts are split into words part by part.
PART_CHARS = 1_000_000
# A space between two words always starts a new one.
_WORD_START = re.compile(r"(?<=[^\W\d_]) (?=[A-Za-z])")

ENCODED = "doc_id long, token_ids binary, decoded binary"


class MergeReplay:
    """A vocabulary given as ranks: of all neighbouring tokens that form another token, the lowest rank merges first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ids = ranks
        self.token_bytes = [b""] * (1 + max(ranks.values()))
        pairs = []
        for token, rank in ranks.items():
            self.token_bytes[rank] = token
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs.append((left, right, rank))
        table = np.array(pairs, np.int64).reshape(-1, 3)
        keys = table[:, 0] << 32 | table[:, 1]
        order = np.argsort(keys)
        # The last entry is found by no pair and keeps look-ups within bounds.
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(table[order, 2], -1)
        # Tokens whose own merge can bring about a pair of a still lower rank.
        self._overtaken = np.zeros(len(self.token_bytes), bool)
        for side in (0, 1):
            self._overtaken[table[table[:, side] > table[:, 2], side]] = True

    @classmethod
    def from_lines(cls, lines: bytes) -> MergeReplay:
        """Read a rank file: a base64 token and its rank on each line."""
        return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, lines.splitlines()))})

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair forms, or -1."""
        keys = left << 32 | right
        found = np.searchsorted(self._keys, keys)
        return np.where(self._keys[found] == keys, self._ranks[found], -1)

    def _merge_one(self, tokens: list[int]) -> list[tuple[int, int]]:
        """Tokens left of one word, with their first positions: the leftmost pair of the lowest rank merges each time."""
        size = len(tokens)
        after, before = [*range(1, size + 1)], [*range(-1, size - 1)]
        waiting: list[tuple[int, int]] = []

        def rank(at: int) -> int | None:
            right = after[at]
            return self.ids.get(self.token_bytes[tokens[at]] + self.token_bytes[tokens[right]]) if right < size else None

        for at in range(size):
            if (found := rank(at)) is not None:
                waiting.append((found, at))
        waiting.sort()
        while waiting:
            merged, at = heappop(waiting)
            if tokens[at] < 0 or rank(at) != merged:
                continue
            gone = after[at]
            tokens[at], tokens[gone], after[at] = merged, -1, after[gone]
            if after[at] < size:
                before[after[at]] = at
            for changed in (before[at], at):
                if changed >= 0 and (found := rank(changed)) is not None:
                    heappush(waiting, (found, changed))
        return [(at, token) for at, token in enumerate(tokens) if token >= 0]

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """Tokens of every word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.concatenate([[0], np.cumsum(lengths)])
        size, word_of = int(starts[-1]), np.repeat(np.arange(len(words)), lengths)
        byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)
        # One position more stands for "no neighbour": no pair with its token exists.
        tokens = np.append(byte_ids[np.frombuffer(b"".join(words), np.uint8)], -1)
        after, before = np.arange(1, size + 2), np.arange(-1, size)
        after[starts[1:] - 1] = before[starts[:-1]] = size

        index: defaultdict[int, list[np.ndarray]] = defaultdict(list)
        waiting: list[int] = []

        def enter(at: np.ndarray) -> None:
            """List these positions under the ranks of the pairs that start there."""
            ranks = self._rank(tokens[at], tokens[after[at]])
            order = np.argsort(ranks, kind="stable")[np.count_nonzero(ranks < 0) :]
            at, ranks = at[order], ranks[order]
            borders = [0, *(np.flatnonzero(np.diff(ranks)) + 1).tolist(), len(ranks)]
            for first, end in pairwise(borders):
                if first < end:
                    rank = int(ranks[first])
                    if rank not in index:
                        heappush(waiting, rank)
                    index[rank].append(at[first:end])

        enter(np.arange(size))
        while waiting:
            rank = heappop(waiting)
            at = np.unique(np.concatenate(index.pop(rank)))
            at = at[self._rank(tokens[at], tokens[after[at]]) == rank]
            if len(at) > 1:
                # Of pairs that overlap, as in a run of equal letters, every other one merges, from the left.
                overlaps = np.append(False, after[at[:-1]] == at[1:])
                first = np.maximum.accumulate(np.where(overlaps, 0, np.arange(len(at))))
                at = at[(np.arange(len(at)) - first) % 2 == 0]
            if self._overtaken[rank] and len(at) > 1:
                # Here the first merge in a word may change what its next one is, so such words are merged one by one.
                owner = word_of[at]
                repeated = np.unique(owner[1:][owner[1:] == owner[:-1]])
                for word in repeated.tolist():
                    own = slice(starts[word], starts[word + 1])
                    live = np.flatnonzero(tokens[own] >= 0)
                    left = self._merge_one(tokens[own][live].tolist())
                    tokens[own] = -1
                    tokens[starts[word] + live[[k for k, _ in left]]] = [token for _, token in left]
                at = at[~np.isin(owner, repeated)]
            gone = after[at]
            tokens[at], tokens[gone] = rank, -1
            after[at] = after[gone]
            before[after[at]] = at
            before[size] = size
            left = before[at]
            enter(np.concatenate([left[left < size], at]))

        live = tokens[:-1] >= 0
        ids = tokens[:-1][live]
        ends = np.concatenate([[0], np.cumsum(live)])[starts]
        # A word that is a token takes it, even where merges alone would not lead there.
        whole = map(self.ids.get, words)
        return [np.array([token]) if token is not None else ids[a:b] for token, a, b in zip(whole, ends[:-1], ends[1:], strict=True)]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist()))


def _parts(text: str) -> Iterator[str]:
    """The text in parts of about ``PART_CHARS`` that begin where a word does."""
    start = 0
    while start + PART_CHARS < len(text) and (cut := _WORD_START.search(text, start + PART_CHARS)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int | None, bytes | None]]]:
    rows, size = [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            text = text.as_py()
            if rows and size + len(text or b"") > CHUNK_BYTES:
                yield rows
                rows, size = [], 0
            rows.append((doc_id, text))
            size += len(text or b"")
    if rows:
        yield rows


@cache
def _vocabulary(name: str) -> MergeReplay:
    with open(SparkFiles.get(name), "rb") as file:
        return MergeReplay.from_lines(file.read())


def _encode(name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(name)
        for rows in _chunks(batches):
            numbers: defaultdict[str, int] = defaultdict(count().__next__)
            texts = []
            for _, text in rows:
                parts = (split_pieces(part) for part in _parts((text or b"").decode("utf-8", "replace")))
                texts.append(np.concatenate([np.fromiter(map(numbers.__getitem__, part), np.uint32, len(part)) for part in parts]))
            tokens = vocabulary.merge([word.encode() for word in numbers]) if numbers else [np.zeros(0, np.int64)]
            ids, sizes = np.concatenate(tokens).astype("<u4"), np.fromiter(map(len, tokens), np.int64, len(tokens))
            starts = np.cumsum(sizes) - sizes
            encoded, decoded = [], []
            for words in texts:
                lengths = sizes[words]
                shift = starts[words] - np.cumsum(lengths) + lengths
                text = ids[np.repeat(shift, lengths) + np.arange(lengths.sum())]
                encoded.append(text.tobytes())
                decoded.append(vocabulary.decode(text))
            columns = [pa.array([doc_id for doc_id, _ in rows], pa.int64()), pa.array(encoded, pa.binary()), pa.array(decoded, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "token_ids", "decoded"])

    return run


def encode_corpus(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode every text with a byte-level BPE vocabulary given as ranks.

    Returns ``doc_id``, ``token_ids`` (little-endian unsigned 32-bit integers) and ``decoded`` (the bytes that the
    ids stand for). Each word that the split pattern finds is encoded by itself; there are no special tokens. Null and
    empty texts have no tokens. Repeated rows each get a result; other columns are ignored. A text needs memory in
    proportion to its length.
    """
    docs.sparkSession.sparkContext.addFile(ranks_path)
    return texts_of(docs).mapInArrow(_encode(os.path.basename(ranks_path)), ENCODED)


def corpus_token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of all documents, with the ranks in ``TOKENIZER_DIR``."""
    encoded = encode_corpus(read_table(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
