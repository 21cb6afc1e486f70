"""BPE by merge replay: equal to the library that defines the rank files, and an exact round trip."""

import os
import random

import numpy as np
import pytest
import tiktoken

from fleetpulse.llm import merge_replay
from fleetpulse.llm.merge_replay import RANKS_FILE, MergeReplay, encode_corpus
from fleetpulse.llm.tokenization import PIECES, split_pieces

RANKS_PATH = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


@pytest.fixture(scope="module")
def vocabulary():
    with open(RANKS_PATH, "rb") as file:
        return MergeReplay.from_lines(file.read())


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("test", pat_str=PIECES.pattern, mergeable_ranks=vocabulary.ids, special_tokens={})


def random_texts(seed, n):
    """Made-up texts of repeated syllables, digits, signs and letters of several alphabets."""
    draw = random.Random(seed)
    parts = ["a", "b", "ab", "abc", "the", "ing", "tion", " ", "  ", "\n", "12", "--", "é", "ß", "ст", "漢字", "'s", "<|endoftext|>", "\U0001f600"]
    return ["".join(draw.choices(parts, k=draw.randrange(80))) for _ in range(n)]


def test_equals_the_library(spark, library):
    texts = [*random_texts(1, 400), None, "", " ", "a" * 3001, " " * 999, "=" * 500, "ab" * 700]
    docs = spark.createDataFrame([(k, text, "x") for k, text in enumerate(texts)], "doc_id long, text string, chunk string")
    rows = {row.doc_id: row for row in encode_corpus(docs, RANKS_PATH).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        assert np.frombuffer(rows[k].token_ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(rows[k].decoded).decode() == (text or "")


def test_merges_that_a_lower_rank_overtakes(library):
    """After "bc" has formed, "a" + "bc" has a lower rank than the next "bc"."""
    ranks = {bytes([b]): b for b in range(256)} | {b"abc": 256, b"bc": 257, b"cb": 258}
    own, other = MergeReplay(ranks), tiktoken.Encoding("small", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(2)
    words = [bytes(draw.choices(b"abc", k=draw.randrange(1, 20))) for _ in range(500)]
    assert [ids.tolist() for ids in own.merge(words)] == [other.encode_ordinary(word.decode()) for word in words]


def test_long_texts_split_alike_in_parts(monkeypatch):
    monkeypatch.setattr(merge_replay, "PART_CHARS", 50)
    text = " ".join(random_texts(3, 200))
    parts = [*merge_replay._parts(text)]
    assert len(parts) > 20
    assert [piece for part in parts for piece in split_pieces(part)] == split_pieces(text)


def test_small_chunks_and_repeated_rows(spark, library, monkeypatch):
    monkeypatch.setattr(merge_replay, "CHUNK_BYTES", 10)
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "two three")], "doc_id long, text string")
    rows = encode_corpus(docs, RANKS_PATH).collect()
    assert sorted((row.doc_id or 0, bytes(row.decoded)) for row in rows) == [(0, b"two three"), (1, b"one two"), (1, b"one two")]


def test_empty_table(spark):
    assert encode_corpus(spark.createDataFrame([], "doc_id long, text string"), RANKS_PATH).collect() == []
