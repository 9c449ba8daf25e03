"""Filter audit, importance resampling and token counts against plain recomputations, on rows made up here."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from tokenizers import Tokenizer

from thetadesk.llm import bpe, filter_audit, importance, token_counts

SPACE = r"[^\x20\x09-\x0D]+"
PIECES = ["ba", "Do", "KILU", "mera!", "no#si", "é", "漢字", "tumo,", "vaku", " ", "zeni\x1cx"]


def text_of(seed, n):
    rng = random.Random(seed)
    some = rng.sample(PIECES, rng.randint(1, len(PIECES)))
    return "".join(rng.choice(some) + (str(rng.randint(0, 300)) if rng.random() < 0.7 else "") + rng.choice([" ", "\n", "\t "]) for _ in range(n))


def odd_rows():
    """Ids, texts and languages with nulls, empty and long texts, copies and repeated rows."""
    rng = random.Random(8)
    rows = [(k, text_of(k, rng.choice([0, 3, 40, 130, 300])), rng.choice(["aa", "bb", None])) for k in range(150)]
    rows += [(200 + k, rows[rng.randint(0, 40)][1], "aa") for k in range(60)]
    return rows + [(300, None, "aa"), (301, "", "cc"), (302, text_of(5, 30_000), "bb"), rows[7], (None, rows[9][1], "aa"), (None, "x", None)]


def test_filter_audit_matches_every_order_run_through(spark, monkeypatch):
    rows = odd_rows()
    labels = [(k, k % 3 == 0, None if k % 7 else True) for k in range(0, 260, 2)]
    good, toxic = {k for k, g, _ in labels if g}, {k for k, _, t in labels if t}
    order_of = lambda i: -1 if i is None else i
    first = {}
    for i, text, _ in rows:
        first[text or ""] = min(first.get(text or "", 10**9), order_of(i))
    parts = defaultdict(list)
    for i, text, lang in rows:
        text = text or ""
        words = re.findall(SPACE, text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": order_of(i) > first[text]}
        parts[lang or ""].append((i, {f for f, failed in fails.items() if failed}))
    want = {}
    for part, docs in parts.items():
        total = Counter()
        for order in permutations("ABCDE"):
            left = docs
            for step, own in enumerate(order, 1):
                gone = [d for d in left if own in d[1]]
                left = [d for d in left if own not in d[1]]
                total[own] += len(gone)
                failing = sum(own in d[1] for d in docs)
                want[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), sum(d[1] == {own} for d in docs), sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone), own]
        for key, row in want.items():
            if key[0] == part:
                row[-1] = total[row[-1]]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")  # several ranges of ids
    try:
        docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, lang string, part string, short int")
        got = filter_audit.audit_texts(docs, spark.createDataFrame(labels, "doc_id long, good boolean, toxic boolean")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert len(got) == len(want) and {(r["part"], r["filter_order"], r["step"]): [r[c] for c in columns] for r in got} == want
    assert filter_audit.audit_texts(docs.limit(0), spark.createDataFrame([], "doc_id long, good boolean, toxic boolean")).count() == 0


def bucket_counts(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), Counter(zlib.crc32(f.encode()) % 10000 for f in [*words, *map(" ".join, zip(words, words[1:]))])


@pytest.mark.parametrize("percent", [25, 100, 0])
def test_resampling_matches_a_sort_of_all_documents(spark, percent):
    rows = [(i, text) for i, text, _ in odd_rows() if i is not None] + [(400, "w" * 90 + " a " + "v" * 33)]
    rows = sorted(dict(rows).items())
    target = [(text_of(k, 60),) for k in (1, 2, 3)] + [(None,)]
    counts = {i: bucket_counts(text) for i, text in rows}
    s, t = (sum((c for _, c in found), Counter()) for found in (counts.values(), [bucket_counts(x) for x, in target]))
    up, down = float(sum(t.values()) + 10000), float(sum(s.values()) + 10000)
    gain = [math.floor(1000 * math.log((t[b] + 1) * down / ((s[b] + 1) * up))) for b in range(10000)]
    want = {}
    for i, (n_words, own) in counts.items():
        n = sum(own.values())
        weight = sum(gain[b] * k for b, k in own.items()) // n if n else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [n, weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    enough = sorted((i for i in want if counts[i][0] >= 20), key=lambda i: (-want[i][2], i))
    for place, i in enumerate(enough[: percent * len(enough) // 100], 1):
        want[i][3] = place
    docs = spark.createDataFrame([(*row, 0, 0) for row in rows], "doc_id long, text string, rank int, weight int").repartition(5)
    got = importance.resample(docs, spark.createDataFrame(target, "text string"), percent).collect()
    assert len(got) == len(want) and {r["doc_id"]: [r[c] for c in ("n_features", "weight", "score", "rank")] for r in got} == want


def test_ties_are_drawn_by_id_and_repeats_never_exceed_the_number_asked_for(spark, monkeypatch):
    monkeypatch.setattr(importance, "noise", lambda id_col, seed: importance.F.lit(0).cast("long"))
    ids = [9, 4, -5, 7, 7, 7, 7, 2**62, -(2**62), None]
    weighed = spark.createDataFrame([(i, 30, 0, 5) for i in ids] + [(1, 19, 0, 99)], "doc_id long, n_words long, n_features long, weight long")
    got = importance.draw(weighed, 60, 7).filter("rank is not null").orderBy("rank").collect()
    assert [(r["doc_id"], r["rank"]) for r in got] == [(None, 1), (-(2**62), 2), (-5, 3), (4, 4), (7, 5), (7, 6)]
    assert importance.draw(weighed.limit(0), 60, 7).count() == 0


def test_token_counts_match_the_library(make):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(12)
    texts = ["".join(rng.choice("aabet  \n\t\x1c\x85\xa0'sdre019½éß漢字🙂<|>_-") for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    texts += ["", "ab" * 30_000, " " * 300, "<|endoftext|>x<|endoftext|>", text_of(3, 3000)]
    library = Tokenizer.from_file(path)
    rows = [*enumerate(texts), (-1, None), (5, texts[5])]
    got = token_counts.count_tokens(make(rows), bpe.Vocabulary(open(path, encoding="utf-8").read()), limit=40).collect()
    sizes = [len(library.encode(text or "", add_special_tokens=False).ids) for _, text in rows]
    want = sorted((i, len((text or "").encode()), n, n > 40) for (i, text), n in zip(rows, sizes))
    assert sorted(tuple(r) for r in got) == want
    assert token_counts.count_tokens(make([]), bpe.Vocabulary(open(path, encoding="utf-8").read())).count() == 0
