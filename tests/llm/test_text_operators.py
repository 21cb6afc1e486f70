"""Text operators against plain-Python versions, on small rows made up for these tests."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetpulse.llm.chunk_dedup import chunk_borders, chunk_digests, cut_chunks, dedup_chunks
from fleetpulse.llm.decontamination import contamination_report
from fleetpulse.llm.line_dedup import RUN_WORDS, dedup_lines, text_prints
from fleetpulse.llm.main_text import extract_main_text, main_text
from fleetpulse.llm.near_duplicates import near_duplicate_groups
from fleetpulse.llm.preferences import TURNS, format_preferences
from fleetpulse.llm.quality import quality_verdicts
from fleetpulse.llm.sharding import permuted, shuffled_shards
from fleetpulse.llm.tokenization import VOCABULARY_FILE, BytePairEncoder, encode_documents
from fleetpulse.llm.toxicity import fit_toxicity, toxicity_scores

SCHEMA = "doc_id long, text string, lang string, source string, shard string"


def prose(seed, n):
    """Made-up text of n words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 8))) for _ in range(n))


def edited(text, every):
    """The text with one word in ``every`` replaced."""
    return " ".join(f"new{k}" if k % every == every - 1 else word for k, word in enumerate(text.split(" ")))


@pytest.fixture(scope="module")
def docs(spark):
    a, b, passage = prose(1, 200), prose(2, 120), prose(3, 70)
    texts = [a, a.upper(), edited(a, 60), edited(edited(a, 60), 47), b, f"{b}\n{passage}", f"{prose(4, 90)}\n{passage}\n{prose(5, 30)}"]
    texts += [None, "", " \n\t", "one two", "one  two", "x" * 50_000, prose(6, 9000), prose(7, 12), prose(7, 12)]
    rows = [(k, text, None if k % 5 == 0 else "en", None if k % 7 == 0 else "s", "clash") for k, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4]], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())


def test_near_duplicates_match_all_pairs(docs):
    rows = {row.doc_id: words(row.text) for row in docs.collect()}
    sets = {k: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for k, w in rows.items()}
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicate_groups(docs).collect()
    assert len(got) == docs.count()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {(k, len(sets[k]), group[k], group[k] == k) for k in sets}
    assert group[3] == 0 and group[5] != 4


def test_near_copies_of_one_text_form_the_components_of_all_pairs(spark):
    base = prose(8, 60).split(" ")
    rng = random.Random(9)
    texts = [" ".join(w if rng.random() > 0.035 else f"n{rng.random()}" for w in base) for _ in range(300)]
    sets = [{tuple(words(t)[i : i + 5]) for i in range(56)} for t in texts]
    group = list(range(len(texts)))

    def top(x):
        while group[x] != x:
            x = group[x]
        return x

    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and top(a) != top(b):
                group[max(top(a), top(b))] = min(top(a), top(b))
    got = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {k: top(k) for k in range(len(texts))}


def test_contamination_matches_a_scan(spark, docs):
    texts = {row.doc_id: row.text for row in docs.collect()}
    part = " ".join(texts[4].split(" ")[30:60])
    items = [(1, part.upper()), (2, "one, two!"), (3, None), (4, ""), (None, part), (10, texts[0][:300]), (10, texts[0][:300])]
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    windows = {}
    for item, text in items:
        w = split(text)
        for k in range(max(0, len(w) - 12) or bool(w)):
            if item is not None:
                windows.setdefault(tuple(w[k : k + 13]), set()).add(str(item))
    got = {r.doc_id: r for r in contamination_report(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for doc, text in texts.items():
        w, hit, found = split(text), set(), set()
        for size in {len(window) for window in windows}:
            for k in range(len(w) - size + 1):
                if names := windows.get(tuple(w[k : k + size])):
                    found |= names
                    hit.update(range(k, k + size))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected = (len(w), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(w))
        assert tuple(got[doc])[1:] == expected, doc
    assert got[4].contaminated and not got[13].contaminated


def test_encoding_equals_the_library_and_decodes_to_the_text(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        encoder = BytePairEncoder(file.read())
    rng = random.Random(4)
    odd = ["".join(rng.choice("aab \n\t\x1c\x85\xa0　'sté漢ß1²¾😀.") for _ in range(40)) for _ in range(500)]
    odd += ["a" * 999, " " * 99, "x <|endoftext|> y<|endoftext|>", "<|endoftext", ""]
    expected = [x.ids for x in library.encode_batch(odd, add_special_tokens=False)]
    assert [x.tolist() for x in encoder.encode(odd)] == expected
    assert [encoder.decode(np.array(x, int)) for x in expected] == [library.decode(x, skip_special_tokens=False) for x in expected]
    texts = {row.doc_id: row.text or "" for row in docs.collect()}
    assert all(row.decoded == texts[row.doc_id] for row in encode_documents(docs, path).collect())


# Chunks that reach across an end of the repeated passage (70 words) stay.
@pytest.mark.parametrize(("dedup", "least"), [(dedup_lines, 70), (dedup_chunks, 40)])
def test_later_repeats_go_and_other_texts_stay(docs, dedup, least):
    before = {row.doc_id: row for row in docs.collect()}
    result = dedup(docs)
    after = {row.doc_id: row for row in result.collect()}
    assert result.count() == docs.count() and result.columns[: len(docs.columns)] == docs.columns
    for k in (0, 4, 7, 8, 9, 10, 11, 12, 13):
        assert after[k].text == before[k].text and after[k].removed_words == 0 and after[k].shard == "clash"
    assert least <= after[6].removed_words <= 70 and 5 in after[6].repeats_of
    assert before[6].text.split("\n")[0][:300] in after[6].text


def test_line_ends_and_empty_lines_do_not_hide_a_repeat(spark):
    lines = [prose(k, 10) for k in range(7)]
    text = "\n".join([*lines, prose(8, 30), ""])
    rows = [(k, text + end.join([*lines, ""])) for k, end in enumerate(["\r\n", "\n\n", "\n  \n"])]
    for row in rows:  # alone, each text repeats its own beginning
        (got,) = dedup_lines(spark.createDataFrame([row], "doc_id long, text string")).collect()
        assert got.text.split() == text.split()
        assert (got.removed_words, got.shared_words, got.repeats_of) == (70, 70, [row[0]])


def repeated_words(texts):
    """By brute force: the words of each text that lie in 50 words in a row of an earlier text, or of earlier words of its own."""
    split, result = [words(text) for text in texts], []
    for k, own in enumerate(split):
        gone = set()
        for other in range(k + 1):
            places = {}
            for j in range(len(split[other]) - RUN_WORDS, -1, -1):
                places[tuple(split[other][j : j + RUN_WORDS])] = j
            for at in range(len(own) - RUN_WORDS + 1):
                found = places.get(tuple(own[at : at + RUN_WORDS]))
                if found is not None and (other < k or found < at):
                    gone.update(range(at, at + RUN_WORDS))
        result.append(len(gone))
    return result


def test_repeats_are_those_of_a_full_search(spark):
    rng = random.Random(30)
    passages = [prose(f"passage {k}", rng.randint(20, 120)) for k in range(30)]
    texts = []
    for k in range(150):
        parts = [rng.choice([prose(f"{k} {j}", rng.randint(1, 40)), rng.choice(passages)]) for j in range(rng.randint(1, 7))]
        texts.append(rng.choice([" ", "\n", ". "]).join(parts))
    texts += ["la " * 300, "la " * 200, "one two three\n" * 90]
    got = dedup_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    expected = repeated_words(texts)
    # A line's first holder may have less of a passage than another earlier text: such a repeat can stay.
    assert all(row.removed_words <= n for row, n in zip(got, expected, strict=True))
    assert sum(row.removed_words for row in got) >= 0.97 * sum(expected) > 5000


def test_every_repeated_passage_of_fifty_words_shares_a_line():
    for k in range(600):
        passage = (prose(k, 50), "la " * 50, "no la la " * 17)[k % 3]
        first, second = (set(text_prints([f"{prose(f'{k} {side}', 40)} {passage} {prose(f'{side} {k}', 40)}".encode()])[0]) for side in "ab")
        assert first & second


def test_pieces_of_two_texts_do_not_add_up(spark):
    a, b = prose(40, 200).split(), prose(41, 200).split()
    texts = [" ".join(a), " ".join(b)] + [" ".join([*a[k : k + 34], *b[k : k + 34]]) for k in range(0, 160, 4)]
    got = dedup_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert all(row.removed_words == 0 for row in got.where("doc_id < 3").collect())
    alone = [dedup_lines(spark.createDataFrame([(0, texts[0]), (1, texts[1]), (2, text)], "doc_id long, text string")) for text in texts[3:6]]
    assert all(row.removed_words == 0 for result in alone for row in result.collect())


def test_repeats_that_start_and_end_within_lines_go(spark):
    passage, broken = prose(20, 52), prose(20, 52).replace(" ", "\n", 30)
    texts = [f"{prose(21, 40)} {passage} {prose(22, 40)}", f"{prose(23, 9)} {passage} {prose(24, 9)}\nend", f"{prose(25, 9)} {broken}\nend", prose(20, 49)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [(r.text, r.removed_words, r.repeats_of) for r in dedup_lines(rows).orderBy("doc_id").collect()]
    assert got[0] == (texts[0], 0, [])
    assert got[1] == (f"{prose(23, 9)} {prose(24, 9)}\nend", 52, [0])
    assert got[2] == (f"{prose(25, 9)} \nend", 52, [0])
    assert got[3][:2] == (texts[3], 0)


def test_every_repeated_passage_of_fifty_words_shares_chunks():
    for k in range(600):
        passage = prose(k, 50) if k % 2 else " ".join(word[0] for word in prose(k, 50).split())
        first, second = (f"{prose(f'{k} {side}', 40)} {passage} {prose(f'{side} {k}', 40)}".encode() for side in "ab")
        codes = np.frombuffer(first, np.uint8)
        assert cut_chunks(second, chunk_digests(codes, chunk_borders(codes)))[1] >= 10


def test_main_text_leaves_surroundings_out():
    page = """<html><head><title>t</title><style>p{}</style></head><body><header>Site</header><nav><a href=x>Menu</a></nav>
    <div class="cookie-notice">Accept</div><article><h1>Title &amp; more</h1><p><b>First<br>line<p>Second  one</p><script>x("</p>")</script>
    <aside>Aside</aside></article><section id="comments"><p>Nice!</p></section><form><p>Mail</p></form><footer>End</footer>"""
    assert main_text(page) == "Title & more\n\nFirst line\n\nSecond one"
    assert main_text(None) == main_text("") == main_text("<div></p>") == ""
    assert main_text("<div>a <") == "a <"
    assert main_text("<div>" * 3000 + "deep") == "deep"


@pytest.mark.parametrize("wrapper", ["form", "div class='has-sidebar'", "div class='layout-sidebar-right'", "div id='no-comments'", "form><div class='has-sidebar'"])
@pytest.mark.parametrize("body", ["article", "div"])
def test_wrappers_of_the_whole_page_do_not_hide_the_article(wrapper, body):
    text = prose(1, 80)
    page = f"<body><div><a href='/'>Home</a></div><{wrapper}><nav>Menu</nav><{body}><p>{text}</p></{body}><div class='comments'>{prose(2, 20)}</div></div></form>"
    assert main_text(page) == text
    assert text in main_text(page.replace("<body>", "<body><h1>Site</h1>"))


def test_titles_and_lesser_sections_belong_to_the_text():
    body = f"<p>{prose(1, 60)}</p><p>{prose(2, 50)}</p>"
    menu = "<nav><a href='/'>Home</a></nav><ul><li><a href='/a'>All</a></li><li><a href='/b'>News</a></li></ul>"
    assert main_text(f"<body>{menu}<h1>Short title</h1><div>{body}</div></body>") == f"Short title\n\n{prose(1, 60)}\n\n{prose(2, 50)}"
    items = "".join(f"<li>{prose(k, 4)}</li>" for k in range(4))
    page = f"<body>{menu}<section>{body}</section><section><h2>Steps</h2><p>{prose(3, 12)}</p><ul>{items}</ul></section></body>"
    assert main_text(page).split("\n\n") == [prose(1, 60), prose(2, 50), "Steps", prose(3, 12), *(prose(k, 4) for k in range(4))]


@pytest.mark.parametrize("name", ["class='side-effects'", "class='notice-period x'", "id='search-results-analysis'"])
def test_names_count_as_a_whole(name):
    page = f"<article><p>{prose(1, 50)}</p><div {name}><p>{prose(2, 9)}</p></div><div class='ad'>Buy</div><div id='ad-slot-2'>Now</div><div class='related-posts'>More</div></article>"
    assert main_text(page) == f"{prose(1, 50)}\n\n{prose(2, 9)}"


def test_long_comments_stay_out():
    page = f"<div><h1>Title</h1><p>{prose(1, 40)}</p></div><div class='comments'><article>{prose(2, 200)}</article></div>"
    assert main_text(page) == f"Title\n\n{prose(1, 40)}"


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, None, None, 5), (1, "u", "<p>é x</p>", 5), (None, "u", "", 5)], "page_id long, url string, html string, text int")
    assert sorted(map(tuple, extract_main_text(pages).collect()), key=str) == sorted([(1, None, "", 0), (1, "u", "é x", 3), (None, "u", "", 0)], key=str)


def test_preferences_share_the_common_prefix(spark):
    # Invented chat turns.
    chosen = [("user", "Hi"), ("assistant", "Hello"), ("user", None), ("assistant", "Yes")]
    rejected = [*chosen[:3], ("assistant", "No!")]
    pairs = [(1, chosen, rejected), (2, chosen, chosen), (3, None, rejected), (4, chosen, chosen[:2])]
    got = {r.pair_id: r for r in format_preferences(spark.createDataFrame(pairs, f"pair_id long, chosen {TURNS}, rejected {TURNS}")).collect()}
    assert [got[k].shared_turns for k in (1, 2, 3, 4)] == [3, 4, 0, 2]
    (span,) = got[1].rejected_spans
    assert got[1].rejected[span.start : span.stop] == "No!\n<|end|>\n" and got[2].chosen == "" and got[3].prompt == ""


def test_shards_are_a_permutation(docs):
    for size in (1, 2, 3, 17, 1000, 4097):
        assert sorted(permuted(np.arange(size), size)) == list(range(size))
    rows = shuffled_shards(docs, shards=5).collect()
    assert sorted((r.shard, r.slot) for r in rows) == sorted((n % 5, n // 5) for n in range(len(rows)))


def test_quality_statistics_and_outliers(spark, docs):
    clean = [(100 + k, prose(100 + k, 150), "en", "s", "") for k in range(60)]
    noisy = [(200, prose(200, 150).replace(" ", "### "), "en", "s", ""), (201, f"{prose(201, 40)}\n" * 3, "en", "s", "")]
    got = {r.doc_id: r for r in quality_verdicts(docs.union(spark.createDataFrame(clean + noisy, SCHEMA))).collect()}
    assert all(got[100 + k].kept for k in range(60))
    assert not got[200].base_failed and not got[200].kept and got[200].n_symbols == 447
    assert got[201].base_failed and got[201].n_dup_lines == 2 and got[201].n_repeat_words == 120
    assert (got[7].n_words, got[7].word_chars, got[7].base_failed) == (0, 0, True)


def test_small_groups_are_measured_against_wider_ones(spark):
    # Every source holds one text, and one language only two: one that is usual and one full of symbols.
    rows = [(k, prose(k, 150), "en", f"s{k}", "") for k in range(40)]
    rows += [(40, prose(40, 150).replace(" ", "### "), "en", "s40", ""), (41, prose(41, 150), "fr", "s", ""), (42, prose(42, 150).replace(" ", "### "), "fr", "s", "")]
    got = {r.doc_id: r for r in quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(r.distance is not None for r in got.values())
    assert [k for k, r in sorted(got.items()) if not r.kept] == [40, 42]


def test_toxicity_learns_from_labels(spark, docs):
    # Made-up insults mark the toxic texts.
    texts = [(k, f"{prose(k, 60)} {'you zork, vile grub' if k % 4 == 0 else 'thanks'} {prose(-k, 20)}") for k in range(1, 241)]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(k, None if k == 7 else int(k % 4 == 0)) for k in range(1, 181)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity_scores(rows, fit_toxicity(rows, labels)).collect()}
    assert all((scores[k] >= 0.3) == (k % 4 == 0) for k in range(181, 241))
    none = toxicity_scores(docs, fit_toxicity(docs, labels.limit(0))).collect()
    assert len(none) == docs.count() and all(0 <= r.score < 0.3 or r.score == 0.01 for r in none)


def test_toxicity_learns_terms_that_only_insult_together(spark):
    # A made-up insult and a made-up group: each is harmless in most texts, both together are toxic.
    def text(k):
        return f"{prose(k, 40)} {'zork' if k % 3 == 0 else ''} {prose(-k, 20)} {'glimmerfolk' if k % 5 < 2 else ''}"

    toxic = {k: k % 3 == 0 and k % 5 < 2 for k in range(1, 901)}
    rows = spark.createDataFrame([(k, text(k)) for k in toxic], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(toxic[k])) for k in range(1, 601)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity_scores(rows, fit_toxicity(rows, labels)).collect()}
    assert all((scores[k] >= 0.3) == toxic[k] for k in range(601, 901))


def test_empty_tables(spark, docs):
    empty = docs.limit(0)
    items, labels = spark.createDataFrame([], "item_id long, text string"), spark.createDataFrame([], "doc_id long, toxic int")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    for result in (near_duplicate_groups(empty), contamination_report(docs, items), dedup_lines(empty), dedup_chunks(empty), quality_verdicts(empty), shuffled_shards(empty), toxicity_scores(empty, fit_toxicity(empty, labels)), encode_documents(empty, vocabulary)):
        assert result.count() in {0, docs.count()}
