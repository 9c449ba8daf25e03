"""Corpus operators against brute-force versions and exact round trips, on rows made up here:
nulls, empty and very long texts, ties, repeated rows and empty tables are among them."""

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from thetadesk.llm import batches, bpe, chat, contamination, exact_copies, language, licenses, marking, repeated_spans, similar_sets, toxicity, urls

WORDS = "ba do ki lu mera nosi pato rivu sela tumo vaku zeni".split()


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


def rows_of(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_exact_copies_match_a_dictionary(make):
    long = prose(1, 9000)
    texts = [None, "", " \t\n", "ab c", "a\u00a0bc", "abc", "a b c", long, long.replace(" ", "\n", 40), long[:-1] + "!", "!" + long[1:], prose(2, 30), "abc"]
    rows = [*enumerate(texts), (5, "abc")]
    groups = defaultdict(list)
    plain = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    for i, t in rows:
        groups[plain(t)].append((-len(t or ""), i))
    want = sorted((i, min(groups[plain(t)])[1], len(groups[plain(t)]), min(groups[plain(t)])[1] == i, hashlib.sha256(plain(t).encode()).hexdigest()) for i, t in rows)
    assert rows_of(exact_copies.group_copies(make(rows)), "doc_id", "keep_id", "group_size", "kept", "text_sha256") == want
    left = exact_copies.drop_copies(make(rows))
    assert left.columns == make(rows).columns and sorted(r["doc_id"] for r in left.collect()) == sorted({w[1] for w in want})
    assert exact_copies.group_copies(make([])).count() == 0


def test_different_texts_stay_though_they_share_an_id_or_have_none(make):
    one, two, three = (prose(k, 60) for k in (21, 22, 23))
    rows = [(None, one), (None, one), (None, two), (1, three), (2, three), (2, "other"), (2, None)]
    left = exact_copies.drop_copies(make(rows))
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in left.collect()) == sorted([(0, one), (0, two), (1, three), (2, "other"), (2, "")])
    rows = [(None, one), (None, one + " more"), (None, two), (1, three), (2, three + " more"), (2, "other")]
    left = [(r["doc_id"] or 0, r["text"].removesuffix(" more")) for r in similar_sets.keep_one_each(make(rows)).collect()]
    assert sorted(left) == sorted([(0, one), (0, two), (1, three), (2, "other")])


def test_rows_part_by_marked_ids(make, monkeypatch):
    monkeypatch.setattr(marking, "WORDS", 8)
    rows = make([*((i, "t") for i in range(2000)), (7, "again"), (None, None)])
    ids = make([*((i, "") for i in range(0, 300, 7)), (None, "")]).select("doc_id")
    likely, others = ([r["doc_id"] for r in part.collect()] for part in marking.part_by_ids(rows, ids, "doc_id"))
    wanted = {None, *range(0, 300, 7)}
    assert wanted <= set(likely) and not wanted & set(others) and len(likely) + len(others) == 2002 and others
    left = marking.without_ids(rows, ids, "doc_id")
    assert left.columns == rows.columns and sorted(r["doc_id"] for r in left.collect()) == [i for i in range(2000) if i not in wanted]


def sequences(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_copies_match_all_pairs(make):
    rng, rows = random.Random(3), [(0, None), (1, ""), (2, "one two"), (3, "One  two"), (4, "one two three"), (5, prose(9, 20000))]
    for group in range(12):
        words = prose(group, rng.choice([6, 20, 60, 300])).split()
        for _ in range(rng.choice([1, 2, 12])):
            copy = [w if rng.random() > rng.choice([0, 0.01, 0.04]) else "edit" + str(rng.random()) for w in words]
            rows.append((len(rows), " ".join(copy)))
    rows.append(rows[-1])
    sets, parent = {i: sequences(t) for i, t in rows}, {i: i for i, _ in rows}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i in sets:
        for j in sets:
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    want = sorted((i, len(sets[i]), root(i)) for i, _ in rows)
    assert rows_of(similar_sets.find_classes(make(rows)), "doc_id", "n_shingles", "component_id") == want
    assert similar_sets.find_classes(make([])).count() == 0


@pytest.mark.parametrize("n_words", [36, 68])
def test_texts_link_with_those_that_they_begin(n_words):
    for k in range(400):
        text = prose(k, n_words)
        sets = list(similar_sets.sorted_sets(pa.array([text, text + " more"])))
        assert len(similar_sets.spanning_links(sets)) == 1


def test_similar_documents_meet_though_others_share_their_passages(make):
    passages = [prose(700 + k, 20) for k in range(24)]
    rows = [(k, f"{passages[k % 24]} {prose(800 + k, 60)}") for k in range(240)]
    rows += [(500, " ".join(passages)), (501, " ".join([*passages[:22], prose(799, 40)]))]
    got = {r["doc_id"]: r["component_id"] for r in similar_sets.find_classes(make(rows)).collect()}
    assert got == {**{k: k for k in range(240)}, 500: 500, 501: 500}


def test_texts_that_share_half_of_their_words_stay_out_of_one_block(make):
    passage = prose(600, 100)
    rows = [(k, f"{passage} {prose(900 + k, 100)}") for k in range(400)] + [(500, f"{passage} {prose(900, 100)} more")]
    meeting = similar_sets.meeting_pairs(similar_sets.describe(make(rows), "doc_id", "text"))
    assert meeting.count() == 1


@pytest.mark.parametrize("limit, most", [("BLOCK", 8), ("SEQUENCES", 1000), ("SKETCHES", 32)])
def test_large_blocks_are_dealt_into_parts_without_losing_links(make, monkeypatch, limit, most):
    monkeypatch.setattr(similar_sets, limit, most)
    words = prose(4, 200).split()
    rows = [(k, " ".join([*words[:k], "new" + str(k), *words[k + 1 :]])) for k in range(40)]
    assert {r["component_id"] for r in similar_sets.find_classes(make(rows)).collect()} == {0}


def test_only_sets_and_bands_that_occur_again_are_joined(make, monkeypatch):
    joined = []

    def part(rows, ids, id_col):
        parts = marking.part_by_ids(rows, ids, id_col)
        joined.append(parts[0].count() / rows.count())
        return parts

    monkeypatch.setattr(similar_sets, "part_by_ids", part)
    rows = [(k, prose(k, 60)) for k in range(300)] + [(500, prose(7, 60)), (501, prose(8, 60) + " more")]
    got = {r["doc_id"]: r["component_id"] for r in similar_sets.find_classes(make(rows)).collect()}
    assert got == {**{k: k for k in range(300)}, 500: 7, 501: 8}
    assert len(joined) == 4 and max(joined) < 0.05


def test_repeated_spans_match_a_scan_in_order(make):
    shared = prose(5, 40)
    texts = [None, "", "x" * 99, "x" * 350, prose(6, 50) + shared, shared[:160] + prose(7, 30), "é" * 120 + shared, prose(8, 10) + shared + prose(9, 10) + shared[5:], shared]
    seen, want = set(), []
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = [True] * 100
            seen.add(data[k : k + 100])
        want.append((i, bytes(b for b, g in zip(data, gone) if not g)))
    assert [(i, bytes(k)) for i, k in rows_of(repeated_spans.remove_repeats(make(list(enumerate(texts)))), "doc_id", "kept")] == want


def test_repeated_spans_keep_rows_that_share_an_id_or_have_none(make):
    one, two = prose(31, 40), prose(32, 40)
    rows = [(None, two), (None, one), (3, "b" + two), (3, "a" + prose(33, 40)), (3, None), (4, one), (4, one)]
    want = [(0, one), (0, two), (3, ""), (3, "b"), (3, "a" + prose(33, 40)), (4, ""), (4, "")]
    got = repeated_spans.remove_repeats(make(rows)).collect()
    assert sorted((r["doc_id"] or 0, r["kept"].decode()) for r in got) == sorted(want)


def test_benchmark_items_match_exact_containment(spark, make):
    items = [(k, prose(100 + k, n)) for k, n in enumerate([3, 8, 20, 45])] + [(9, None), (10, ""), (1, prose(101, 8))]
    half = " ".join(items[3][1].split()[:22])
    docs = [(0, None), (1, ""), (2, prose(1, 5000) + " " + items[2][1].upper() + "! " + prose(2, 50)), (3, half), (4, " ".join(items[3][1].split()[:40])), (5, items[0][1]), (6, items[1][1]), (6, items[1][1])]
    found = contamination.find_items(make(docs), spark.createDataFrame(items, "item_id long, text string"), block=2)
    assert rows_of(found, "doc_id", "item_id") == [(2, 2), (4, 3), (5, 0), (6, 1)]
    clean = contamination.keep_clean(make(docs), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(r["doc_id"] for r in clean.collect()) == [0, 1, 3]


def test_texts_are_filtered_in_pieces_of_bounded_size(make):
    rows = make([(k, "x" * 900_000) for k in range(7)] + [(7, None), (8, ""), (9, "x" * 2_500_000)]).coalesce(1)
    kept = batches.filter_texts(rows, lambda texts: np.full(len(texts), texts.nbytes < 2_000_100))
    assert kept.columns == rows.columns and sorted(r["doc_id"] for r in kept.collect()) == list(range(9))


def test_items_of_any_length_are_found_as_brute_force_finds_them(spark, make):
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice("ab cd ef gh".split()) for _ in range(n))
    items = [(k, text(k % 9)) for k in range(40)]
    docs = [(k, text(rng.choice([0, 1, 3, 4, 5, 9, 30]))) for k in range(60)]

    def runs(words, size):
        return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}

    want = []
    for d, doc in docs:
        for i, item in items:
            words = item.split()
            size = min(len(words), 5)
            if size and len(runs(words, size) & runs(doc.split(), size)) >= 0.75 * len(runs(words, size)):
                want.append((d, i))
    benchmark = spark.createDataFrame(items, "doc_id long, text string")
    for block in (7, 1000):
        assert rows_of(contamination.find_items(make(docs), benchmark, block=block, item_col="doc_id"), "doc_id", "item_doc_id") == sorted(want)
    assert sorted(r["doc_id"] for r in contamination.keep_clean(make(docs), benchmark, item_col="doc_id").collect()) == sorted({d for d, _ in docs} - {d for d, _ in want})
    assert contamination.find_items(make(docs), benchmark.limit(0), item_col="doc_id").count() == 0
    assert contamination.find_items(make([]), benchmark, item_col="doc_id").count() == 0


def test_tokens_match_the_library_and_decode_exactly(make):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(11)
    texts = ["".join(rng.choice("aabet  \n\t\x1c\x85\xa0'sdre019½éß漢字🙂<|>_-") for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    texts += ["", "a" * 5000, " " * 300, "<|endoftext|>x<|endoftext|>", prose(3, 3000)]
    library = Tokenizer.from_file(path)
    got = {r["doc_id"]: r for r in bpe.encode(make([*enumerate(texts), (-1, None)]), bpe.Vocabulary(open(path, encoding="utf-8").read())).collect()}
    for i, text in enumerate(texts):
        assert (got[i]["ids"], got[i]["decoded"]) == (library.encode(text, add_special_tokens=False).ids, text)
    assert (got[-1]["ids"], got[-1]["decoded"]) == ([], "")


def test_pieces_and_ids_stay_the_same_whatever_is_remembered(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    every = "".join(chr(i) + " a"[: i % 3] for i in range(0x10000))
    assert bpe.split_pieces(every) == bpe.PIECES.findall(every)
    monkeypatch.setattr(bpe, "MOST_REMEMBERED", 20)
    words, library = bpe.Vocabulary(open(path, encoding="utf-8").read()), Tokenizer.from_file(path)
    for seed in range(60):
        text = prose(seed % 40, 15) + " été 漢字🙂"
        assert words.encode(text) == library.encode(text, add_special_tokens=False).ids
        assert len(words.known) + len(words.older) < 80


@pytest.mark.parametrize(
    "expression, result",
    [("MIT", True), ("GPL-3.0-only", False), ("GPL-3.0-only OR MIT", True), ("MIT AND GPL-3.0-only OR ISC", True), ("MIT AND (GPL-3.0-only OR GPL-2.0-only)", False), ("Apache-2.0 WITH LLVM-exception AND MIT", True), ("MIT OR", None), ("(MIT", None), ("MIT ISC", None), ("", None)],
)
def test_license_expressions(expression, result):
    assert licenses.evaluate(expression) is result


def test_license_notices_are_found_where_they_start(make):
    rows = [(0, None), (1, "See the GNU General\nPublic-License, or MIT license MIT License."), (2, "// SPDX-License-Identifier: (MIT OR GPL-2.0-only)\nx"), (3, "summit license"), (3, "summit license")]
    got = {r["doc_id"]: r for r in licenses.scan(make(rows)).collect()}
    assert [(n["label"], n["word"]) for n in got[1]["notices"]] == [("gpl", 2), ("mit", 7), ("mit", 9)]
    assert (got[2]["identifiers"], got[2]["accepted"]) == (["gpl-2.0-only", "mit"], True)
    assert got[0]["n_words"] == 0 and got[3]["notices"] == []


def test_url_rules_match_a_scan_of_all_rules(spark):
    rng = random.Random(5)
    rules = [("org/", "allow"), ("a.org/x", "block"), ("a.org/xy", "allow"), ("com/de/", "block"), ("com/de/", "allow")]
    pages = [(k, f"http{rng.choice(['', 's'])}://{rng.choice(['', 'A.', 'b.a.'])}{rng.choice(['a.org', 'ba.org', 'c.com'])}{rng.choice(['', '/', '/x', '/xyz?q', '/de/1#a', '?x/'])}") for k in range(300)] + [(300, None), (301, "a.org/x"), (302, "x://"), (0, "x://a.org/x")]
    want = []
    for k, url in pages:
        host, path = re.match(r"(?s)(?:.*?://([^/?#]*)([^?#]*))?", url or "").groups(default="")
        host = host.lower()
        fit = [(len(r), r, v) for r, v in rules for d, _, p in [r.partition("/")] if ("." + host).endswith("." + d) and path.startswith("/" + p)]
        best = max(fit, default=(0, None, "allow"), key=lambda f: (f[0], f[2]))
        want.append((k, host, path, best[1] or "", best[2]))
    got = urls.judge(spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(rules, "key string, verdict string")).fillna("", ["rule"])
    assert rows_of(got, "page_id", "host", "path", "rule", "verdict") == sorted(want)
    joined = urls.judge(spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(rules, "key string, verdict string"), most_keys=1).fillna("", ["rule"])
    assert rows_of(joined, "page_id", "host", "path", "rule", "verdict") == sorted(want)


def test_chat_examples_round_trip(spark):
    # Made-up turns full of control strings, null fields and repeated numbers.
    turns = [(1, 0, "us\ner\\n<|x", "<|im_end|>\n<\\|a"), (1, 1, "assistant", "</s><\\/s>[INST]"), (1, 2, None, None), (1, 3, "assistant", None), (1, 3, "assistant", "<|im_start|>user\n"), (2, 0, "user", "hi"), (None, 1, "assistant", "x")]
    examples = chat.expand(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert examples.count() == 5
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    got = {r["conv_id"]: r for r in chat.summarize(examples).collect()}
    for conv in (1, 2, None):
        own = [t for t in turns if t[0] == conv]
        loss = "".join(t[3] or "" for t in own if t[2] == "assistant")
        assert (got[conv]["n_turns"], got[conv]["turns_sha256"]) == (len(own), digest("".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own)))
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(loss), digest(loss))


def test_language_of_unseen_texts(spark):
    letters = {"aa": "bado kilu mera", "bb": "schön gruß über", "cc": "que ción llé"}

    def text(lang, seed):
        rng, parts = random.Random(seed), re.findall("..?", letters[lang].replace(" ", ""))
        return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(40))

    docs = spark.createDataFrame([(k, text(lang, k), lang) for k, lang in enumerate(list(letters) * 40)] + [(900, None, "aa"), (901, "x", None)], "doc_id long, text string, lang string")
    model = language.fit(docs)
    new = [(k, text(lang, 1000 + k), lang) for k, lang in enumerate(list(letters) * 20)]
    got = {r["doc_id"]: r["lang_pred"] for r in language.predict(spark.createDataFrame([*new, (98, None, ""), (99, "12 ?²", "")], docs.schema), model).collect()}
    assert all(got[k] == lang for k, _, lang in new) and got[98] == got[99] == "und"
    assert language.keep_identified(docs, model).columns == docs.columns
    uneven = docs.filter("lang != 'cc' or doc_id < 30")
    few = language.fit(uneven, most_docs=1)
    got = {r["doc_id"]: r["lang_pred"] for r in language.predict(spark.createDataFrame(new, docs.schema), few).collect()}
    assert all(got[k] == lang for k, _, lang in new)
    nothing = language.fit(docs.limit(0))
    assert {r["lang_pred"] for r in language.predict(docs, nothing).collect()} == {"und"}


@pytest.mark.parametrize("quoting", [0, 1])
def test_toxicity_tolerates_gaps_inserted_characters_and_clean_texts_that_quote_insults(spark, quoting):
    # Made-up insults ("zork...", "quimble") in made-up prose.
    insults = ["zorkan", "zorkel", "zorkit", "quimble"]
    rows = [(k, prose(k, 60) + (f" {insults[k % 4]} " if k % 3 == 0 else " ") + prose(k + 500, 60), int(k % 3 == 0)) for k in range(300)]
    rows += [(1000, f"{prose(1000, 40)} {' '.join(insults)} {prose(1001, 40)}", 0)] * quoting
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    hidden = ["zorkum", "q-u-i-m-b-l-e", "q u i m b l e", "quim*ble", "quixmble", "ZORKAN"]
    tests = [(k, f"{prose(900 + k, 20)} {word} {prose(950 + k, 20)}") for k, word in enumerate(hidden)] + [(50 + k, prose(2000 + k, 60)) for k in range(40)] + [(98, None), (99, "")]
    got = {r["doc_id"]: r["score"] for r in toxicity.predict(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()}
    assert [word for k, word in enumerate(hidden) if got[k] < 0.5] == []
    assert sum(got[50 + k] >= 0.5 for k in range(40)) <= 1 and got[98] < 0.5 and got[99] < 0.5
