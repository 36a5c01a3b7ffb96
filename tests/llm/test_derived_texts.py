"""Fill-in-the-middle texts, order-aware fingerprints and ranked search."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
from corpus import SCHEMA, documents, prose
from pyspark.sql import functions as F

from tillroll.llm import fill_in_middle, lexical_search, order_minhash


def expected_middle(doc_id, text):
    """The specified result, cut by plain slicing."""
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if doc_id is None or not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return doc_id, len(text), "plain", None, None, text
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    p, m, s = f"<P>{text[:a]}", f"<M>{text[a:b]}", f"<S>{text[b:]}"
    return doc_id, len(text), *(("spm", a, b - a, s + p + m) if h4 % 100 < 20 else ("psm", a, b - a, p + s + m))


def test_rearranged_texts_match_plain_slicing_and_restore(spark):
    rng = random.Random(4)
    shared = prose(rng, 4000)
    odd = ["a<P>b", "<S", "<", "é" * 5000, "x" * 70000, "漢<M" * 3000, shared, "𝔸 " + shared, shared[7:], "<<S>>", "ab" * 9000]
    rows = [*documents(), *((1000 + i, t, "", "") for i, t in enumerate(odd * 4))]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = fill_in_middle.rearrange(docs)
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(repr(expected_middle(i, t)) for i, t, *_ in rows)
    texts = found.select("doc_id", fill_in_middle.restored(F.col("form"), F.col("output"))).collect()
    assert sorted(map(repr, map(tuple, texts))) == sorted(repr((i, t or "")) for i, t, *_ in rows)


def test_marks_across_chunk_seams_are_seen(monkeypatch):
    monkeypatch.setattr(fill_in_middle, "chunks", lambda data: [data[i : i + 1] for i in range(len(data))])
    assert fill_in_middle.Chunked(b"ab<M>c").marked() and not fill_in_middle.Chunked(b"ab<M >c<P").marked()


def test_shared_passages_give_equal_chunks():
    rng = random.Random(8)
    shared = prose(rng, 3000).encode()
    one, other = (set(fill_in_middle.chunks(prose(rng, 300).encode() + shared)) for _ in range(2))
    assert len(one & other) > 0.7 * len(one)


def test_no_documents_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert fill_in_middle.rearrange(none).isEmpty() and lexical_search.best_documents(none, items).isEmpty()
    assert none.select(order_minhash.fingerprint("text")).isEmpty()


def brute_force_entries(text):
    """Selects the same k-mers one by one, from a dictionary of occurrence numbers."""
    codes, numbers, places = order_minhash.numbered_kmers(text)
    padded, seen, expected = text + "\0" * (order_minhash.KMER - 1), Counter(), {}
    for at in range(len(text)):
        kmer = padded[at : at + order_minhash.KMER]
        expected[at] = kmer, seen[kmer]
        seen[kmer] += 1
    by_place = sorted(zip(places.tolist(), codes.tolist(), numbers.tolist()))
    names = {code: expected[at][0] for at, code, _ in by_place}
    return [(names[code], number) for _, code, number in by_place] == [expected[at] for at in range(len(text))]


def test_kmers_are_numbered_in_text_order():
    rng = random.Random(2)
    assert all(brute_force_entries("".join(rng.choices("ab é", k=n))) for n in (1, 2, 7, 8, 9, 300, 2000))


def test_fingerprints_follow_order_and_edits():
    rng = random.Random(6)
    first, second, other = (prose(rng, 600) for _ in range(3))

    def near(a, b):
        return float(np.mean(order_minhash.entries(a) == order_minhash.entries(b)))

    text = first + second
    assert near(text, text) == 1 and near("", "") == 1 and near("a", "") == 0
    # the same k-mers in another order agree about half as often
    assert 0.3 < near(text, second + first) < 0.75 < near(text, text.replace("é", "e", 5))
    assert near(text, other + prose(rng, 600)) < 0.1 < near(text, first + other) < 0.5


def test_equal_texts_have_equal_fingerprints(spark):
    docs = spark.createDataFrame(documents(), SCHEMA).repartition(5).withColumn("f", order_minhash.fingerprint("text"))
    found = docs.select(F.coalesce("text", F.lit("")).alias("t"), "f").distinct()
    assert found.count() == found.select("t").distinct().count() == found.select("f").distinct().count()
    same = docs.select(order_minhash.likeness(F.col("f"), F.col("f"))).distinct().collect()
    assert [r[0] for r in same] == [1.0]


def test_search_ranks_like_a_full_comparison(spark, monkeypatch):
    # several small trees in a task, several blocks of items
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 1500)
    rng = random.Random(7)
    docs = [*documents(), *((100 + i, prose(rng, rng.randint(1, 90)), "", "") for i in range(300))]
    items = [(i, " ".join(rng.choice(docs)[1].split()[:30]) if i % 3 else prose(rng, 12)) for i in range(20) if i != 9]
    items = [(i, t) for i, t in items if t] + [(50, None), (51, "ZZZZ"), (52, "The the THE of"), (None, "the"), (52, "The the THE of")]

    def terms(text):
        return [t.translate({c: c + 32 for c in range(65, 91)}) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]

    counted = [(i, Counter(terms(t))) for i, t, *_ in docs]
    n = sum(bool(c) for _, c in counted)
    total = sum(sum(c.values()) for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    expected = []
    for item_id, text in {*items}:
        scores = []
        for doc_id, c in counted:
            m = 25 + 75 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t])
            if score and doc_id is not None and item_id is not None:
                scores.append((-score, doc_id))
        expected += [(item_id, k + 1, doc_id, -score) for k, (score, doc_id) in enumerate(sorted(scores)[:10])]
    monkeypatch.setattr(lexical_search, "LEAF", 4)
    found = lexical_search.best_documents(spark.createDataFrame(docs, SCHEMA).coalesce(2), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_trees_leave_out_documents_that_cannot_rank():
    rng = np.random.default_rng(3)
    weights = rng.integers(500, 9000, 400)
    rows = [{int(t): 10**6 for t in rng.choice(np.arange(g * 40, g * 40 + 40), 12, replace=False)} for g in range(10) for _ in range(100)]
    repeats = np.zeros((400, 10), np.int64)
    for g in range(10):
        repeats[g * 40 : g * 40 + 12, g] = 1
    search = lexical_search.Search({}, weights, repeats, 10)
    search.add(list(range(1000)), rows)
    assert search.visited < 0.5 * search.leaves
    for g, best in enumerate(search.best):
        exact = sorted(((sum(int(weights[t]) * v for t, v in r.items() if repeats[t, g]), -i) for i, r in enumerate(rows)), reverse=True)
        assert sorted(best, reverse=True) == exact[:10]
