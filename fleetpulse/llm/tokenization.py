"""Byte-level BPE encoding and decoding with an index of pair occurrences."""

from __future__ import annotations

import heapq
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.text import texts_of
from fleetpulse.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
# Text that is encoded together; its distinct pieces share one pair index.
CHUNK_BYTES = 12_000_000

# How byte-level vocabularies split text before merging.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")



def _latin_pieces() -> re.Pattern[str]:
    """The same pattern for texts of the first 256 characters, spelt out for the faster standard matcher."""
    letters, digits, spaces = ("".join(re.escape(c) for c in map(chr, range(256)) if regex.match(kind, c)) for kind in (r"\p{L}", r"\p{N}", r"\s"))
    pattern = PIECES.pattern.replace(r"[^\s\p{L}\p{N}]", f"[^{spaces}{letters}{digits}]")
    pattern = pattern.replace(r"\p{L}", f"[{letters}]").replace(r"\p{N}", f"[{digits}]").replace(r"\S", f"[^{spaces}]")
    return re.compile(pattern.replace(r"\s", f"[{spaces}]"))


LATIN_PIECES = _latin_pieces()

ENCODED = "doc_id long, token_ids binary, decoded string"


def split_pieces(text: str) -> list[str]:
    """Pieces of a text that merges do not cross."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return PIECES.findall(text)
    return LATIN_PIECES.findall(text)


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = count(0x100)
    return [chr(b if b in printable else next(others)) for b in range(256)]


def _gathered(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The ranges of ``values`` that ``rows`` name, one after the other."""
    sizes = lengths[rows]
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[rows] - ends + sizes, sizes)]


class BytePairEncoder:
    """Vocabulary, merges and added tokens of a byte-level BPE file, applied to many texts at once."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        vocabulary, letters = model["model"]["vocab"], _byte_letters()
        added = {token["content"]: token["id"] for token in model["added_tokens"]}
        self.byte_ids = np.array([vocabulary[x] for x in letters], np.int32)
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in model["model"]["merges"]]
        self.merges = np.array(merges, np.int64).reshape(-1, 3)
        keys = self.merges[:, 0] << 32 | self.merges[:, 1]
        self._ranks = np.argsort(keys, kind="stable")
        self._keys = keys[self._ranks]
        byte_of = {x: b for b, x in enumerate(letters)}
        self.token_bytes = [b""] * (1 + max([*vocabulary.values(), *added.values()]))
        for token, k in vocabulary.items():
            self.token_bytes[k] = bytes(byte_of[x] for x in token)
        for token, k in added.items():
            self.token_bytes[k] = token.encode()
        self.added = added
        self._added = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None

    def _pieces(self, text: str) -> list[str]:
        if self._added is None or not self._added.search(text):
            return split_pieces(text)
        parts = self._added.split(text)
        return [piece for k, part in enumerate(parts) for piece in ([part] if k % 2 else split_pieces(part))]

    def _active(self, index: dict[int, list[np.ndarray]], heap: list[int], left: np.ndarray, right: np.ndarray, at: np.ndarray) -> None:
        """Enter the pairs (left, right) at positions ``at`` into the index, under the rank of their merge."""
        keys = left.astype(np.int64) << 32 | right
        found = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        known = self._keys[found] == keys
        ranks, at = self._ranks[found[known]], at[known]
        order = np.argsort(ranks, kind="stable")
        ranks, at = ranks[order], at[order]
        for group in np.split(np.arange(len(ranks)), np.flatnonzero(np.diff(ranks)) + 1) if len(ranks) else ():
            rank = int(ranks[group[0]])
            if rank not in index:
                index[rank] = []
                heapq.heappush(heap, rank)
            index[rank].append(at[group])

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces, one after the other, and where each piece starts (and the last one ends).

        All pieces are merged together: the index maps each mergeable pair to its positions, and the merge of the
        lowest active rank is applied to all of them at once, which changes the pairs next to them only.
        """
        data = [piece.encode() for piece in pieces]
        lengths = np.fromiter(map(len, data), np.int64, len(data))
        starts = np.concatenate([[0], np.cumsum(lengths)])
        symbols = self.byte_ids[np.frombuffer(b"".join(data), np.uint8)]
        size = len(symbols)
        after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
        after[starts[1:] - 1] = -1
        before[starts[:-1]] = -1

        index: dict[int, list[np.ndarray]] = {}
        heap: list[int] = []
        at = np.flatnonzero(after >= 0)
        self._active(index, heap, symbols[at], symbols[at + 1], at)
        while heap:
            rank = heapq.heappop(heap)
            a, b, new = self.merges[rank]
            at = np.sort(np.concatenate(index.pop(rank)))
            at = at[np.diff(at, prepend=-1) > 0]
            at = at[(symbols[at] == a) & (after[at] >= 0)]
            at = at[symbols[after[at]] == b]
            if a == b and len(at) > 1:  # in a run of equal symbols every other pair merges, from the left
                chained = np.concatenate([[False], after[at[:-1]] == at[1:]])
                first = np.maximum.accumulate(np.where(chained, 0, np.arange(len(at))))
                at = at[(np.arange(len(at)) - first) % 2 == 0]
            gone = after[at]
            following = after[gone]
            symbols[at], symbols[gone], after[at] = new, -1, following
            at_right = at[following >= 0]
            before[following[following >= 0]] = at_right
            left = before[at]
            left = left[left >= 0]
            at = np.concatenate([left, at_right])
            self._active(index, heap, symbols[at], symbols[after[at]], at)

        live = symbols >= 0
        return symbols[live], np.concatenate([[0], np.cumsum(live)])[starts]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; each distinct piece is merged once."""
        numbers: defaultdict[str, int] = defaultdict(count().__next__)
        rows = [np.fromiter(map(numbers.__getitem__, pieces), np.int32, len(pieces)) for pieces in map(self._pieces, texts)]
        ids, starts = self.encode_pieces([*numbers])
        lengths = np.diff(starts)
        for token in self.added.keys() & numbers.keys():
            k = numbers[token]
            ids[starts[k]], lengths[k] = self.added[token], 1
        return [_gathered(ids, starts[:-1], lengths, row) for row in rows]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@cache
def _encoder(name: str) -> BytePairEncoder:
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return BytePairEncoder(file.read())


def _chunks(texts: list[bytes | None]) -> Iterator[slice]:
    """Slices of at most ``CHUNK_BYTES``, or of one longer text."""
    start = size = 0
    for k, text in enumerate(texts):
        if size and size + len(text or b"") > CHUNK_BYTES:
            yield slice(start, k)
            start, size = k, 0
        size += len(text or b"")
    yield slice(start, len(texts))


def _encode(name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in _chunks(texts):
                ids = encoder.encode([(text or b"").decode() for text in texts[part]])
                columns = {
                    "doc_id": batch.column("doc_id")[part],
                    "token_ids": pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                    "decoded": pa.array([encoder.decode(x) for x in ids], pa.string()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return run


def encode_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Encode and decode every text with a byte-level BPE vocabulary (a tokenizer definition in JSON).

    Returns ``doc_id``, ``token_ids`` (little-endian unsigned 32-bit integers, the form in which token shards are
    stored) and ``decoded``. Added tokens written out in a text become their ids, as the file's own library does.
    Null and empty texts have no tokens and decode to an empty text. Repeated rows each get a result; other columns
    are ignored.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary_path)
    return texts_of(docs).mapInArrow(_encode(os.path.basename(vocabulary_path)), ENCODED)


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of all documents, with the vocabulary in ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    encoded = encode_documents(read_table(spark, base_dir, "documents"), path)
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
