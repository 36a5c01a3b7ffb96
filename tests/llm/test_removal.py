"""Passage, line and document deduplication against brute force."""

import hashlib
import random

import numpy as np
import pytest
from corpus import SCHEMA, documents
from pyspark.sql import functions as F

from tillroll.llm import jaccard_join, line_dedup, substring_dedup
from tillroll.llm.components import components


def brute(rows, split, window):
    """Each row's codes and which of them lie in a window that starts in a smaller document."""
    first = {}
    for doc_id, text, *_ in rows:
        codes = split((text or "").encode())
        for i in range(len(codes) - window + 1):
            key = tuple(codes[i : i + window])
            if doc_id is not None:
                first[key] = min(doc_id, first.get(key, doc_id))
    for doc_id, text, *_ in rows:
        codes = split((text or "").encode())
        gone = [False] * len(codes)
        for i in range(len(codes) - window + 1):
            if doc_id is not None and first[tuple(codes[i : i + window])] < doc_id:
                gone[i : i + window] = [True] * window
        yield doc_id, codes, gone


def test_repeated_passages_match_brute_force(spark):
    rows = documents()
    found = substring_dedup.without_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = [
        (d, len(w), sum(gone), b" ".join(x for x, g in zip(w, gone) if not g)) for d, w, gone in brute(rows, bytes.split, 13)
    ]
    assert sum(e[2] for e in expected) > 0
    assert sorted(map(repr, expected)) == sorted(repr((r[0], r[1], r[2], bytes(r[3]))) for r in found)


def test_suffix_automaton_gives_longest_matches():
    rng = random.Random(2)
    for _ in range(50):
        known, text = ([rng.randint(0, 2) for _ in range(30)] for _ in range(2))
        automaton = substring_dedup.SuffixAutomaton()
        automaton.add(known[:15])
        automaton.add(known[15:])
        runs = {tuple(part[i:j]) for part in (known[:15], known[15:]) for i in range(16) for j in range(i, 16)}
        expected = [max(n for n in range(end + 1) if tuple(text[end - n : end]) in runs) for end in range(1, 31)]
        assert list(automaton.statistics(text)) == expected


def test_near_duplicates_form_the_right_classes(spark):
    rows = documents()
    found = {r.doc_id: r for r in jaccard_join.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    sets = {d: set(jaccard_join.n_grams((t or "").encode()).tolist()) for d, t, *_ in rows if d is not None}
    label = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    assert {d: r.class_id for d, r in found.items()} == label
    assert len(set(label.values())) < len(label)
    different = {frozenset(s) for s in sets.values()}
    for d, own in sets.items():
        links = sum(own != s and len(own & s) >= 0.8 * len(own | s) for s in different)
        assert found[d].n_links == links


def test_links_of_a_class_in_blocks_match_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 10)
    words = [f"word{i}" for i in range(150)]
    texts = [" ".join(f"new{i}" if j in (i, 2 * i) else w for j, w in enumerate(words)) for i in range(60)]
    sets = [set(jaccard_join.n_grams(t.encode()).tolist()) for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.n_links for r in jaccard_join.near_duplicates(docs).collect()}
    assert found == {i: sum(s is not o and len(s & o) >= 0.8 * len(s | o) for o in sets) for i, s in enumerate(sets)}


def test_bitmaps_rule_out_no_similar_pair():
    rng = np.random.default_rng(5)
    ruled_out = 0
    for _ in range(3000):
        size = int(rng.integers(1, 400))
        one = np.unique(rng.integers(0, 1 << 32, size, dtype=np.uint32))
        kept = one[rng.random(len(one)) < rng.uniform(0.7, 1)]
        other = np.union1d(kept, rng.integers(0, 1 << 32, int(rng.integers(0, size // 6 + 1)), dtype=np.uint32))
        if not len(other):
            continue
        shared = len(np.intersect1d(one, other))
        similar = shared >= 0.8 * (len(one) + len(other) - shared)
        possible = jaccard_join.may_be_similar(jaccard_join.bitmap(one), len(one), jaccard_join.bitmap(other), len(other), 0.8)
        assert possible or not similar
        ruled_out += not possible
    assert ruled_out > 500


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 51)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(21)} | {(50, 50), (51, 50)}


def test_lines_that_differ_by_one_edit_repeat(spark):
    line = "a line that is long enough to be compared"
    variants = [line, line + "s", line[1:], line.replace("long", "lang"), line.replace("long", "lxxg"), "short", "shart", None]
    rows = [(i, f"{v}\nown text {'abcdefgh'[i] * 90}" if v else v) for i, v in enumerate(variants)] + [(9, "short\n" + "z" * 99)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_lines, r.n_repeated, r.n_near) for r in line_dedup.summary(docs).collect()}
    assert found == {0: (2, 0, 0), 1: (2, 1, 1), 2: (2, 1, 1), 3: (2, 1, 1), 4: (2, 0, 0), 5: (2, 0, 0), 6: (2, 0, 0), 7: (0, 0, 0), 9: (2, 1, 0)}
    texts = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert texts[1] == "own text " + "b" * 90 and texts[4] == rows[4][1] and texts[7] is None


def test_shared_lines_go_but_copies_and_unique_lines_stay(spark):
    notice, copied = "All rights reserved by the owner of this page.", [f"{word * 4} in a text that is copied" for word in ("sun", "hat", "owl", "pig", "jam", "bed")]
    rows = [
        (1, f"{notice}\nthe first page tells about one thing"),
        (2, f"{notice}\nanother page is about something else"),
        (3, "\n".join(copied)),
        (4, "\n".join(copied) + "\nwith a new end"),
        (5, f"{notice}\none row of this id has the notice here"),
        (5, f"a line of its own in the same place\n{notice}"),
        (6, "\n".join([notice, *copied[:3]])),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id, r.text) for r in line_dedup.without_repeated_lines(docs).collect())
    assert found == [
        (1, rows[0][1]),
        (2, "another page is about something else"),
        (3, rows[2][1]),
        (4, rows[3][1]),
        (5, "a line of its own in the same place"),
        (5, "one row of this id has the notice here"),
        (6, ""),
    ]


@pytest.mark.parametrize("small", [1, 16])
def test_longer_lines_may_differ_by_more_edits(spark, monkeypatch, small):
    monkeypatch.setattr(line_dedup, "SMALL_BUCKET", small)

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            above, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
        return row[-1]

    rng = random.Random(8)
    lines = []
    for length in (24, 47, 50, 73, 99, 122, 146, 200, 290, 400):
        line = "".join(rng.choices("abcdefgh ", k=length - 2)) + "xy"
        lines.append(line)
        for edits in (1, 2, 3, 4, 5, 6, 6, 7):
            changed = list(line)
            for _ in range(edits):
                at = rng.randrange(len(changed))
                changed[at : at + rng.randint(0, 1)] = rng.choice(["", "z", "q"])
            lines.append("".join(changed))
    lines = list(dict.fromkeys(lines))
    rng.shuffle(lines)
    found = line_dedup.summary(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    expected = {
        i
        for i, line in enumerate(lines)
        for other in lines[:i]
        if line != other and distance(line, other) <= min(6, min(len(line), len(other)) // 24)
    }
    assert len(expected) > 30 and {r.doc_id for r in found if r.n_near} == expected


def test_sketches_rule_out_different_lines_but_no_near_ones(spark):
    rng = random.Random(3)
    pairs = []
    for _ in range(400):
        line = [rng.choice("abcdefghij éñ") for _ in range(rng.randint(24, 300))]
        near = line.copy()
        for _ in range(min(6, (len(line) - 6) // 24)):
            at = rng.randrange(len(near))
            near[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "é"])
        pairs.append(("".join(line), "".join(near), "".join(rng.sample(line, len(line)))))
    rows = [(i, kind, line) for i, three in enumerate(pairs) for kind, line in enumerate(three)]
    held = spark.createDataFrame(rows, "id int, kind int, line string").withColumns({"chars": F.length("line"), "sketch": line_dedup._sketch()})
    one, other = held.where("kind = 0"), held.where("kind > 0")
    both = one.join(other.toDF("id", "other_kind", "other_line", "other_chars", "other_sketch"), "id")
    found = both.select("other_kind", line_dedup._may_be_near("", "other_").alias("maybe")).collect()
    assert all(r.maybe for r in found if r.other_kind == 1)
    assert sum(r.maybe for r in found if r.other_kind == 2) < len(pairs) / 4


def test_a_pair_of_lines_is_verified_once(spark, monkeypatch):
    """Where near lines are not near the earliest that they meet, no rows are made for their pairs."""
    rng = random.Random(3)
    line = "".join(rng.choices("abcdefghij ", k=300))
    changed = [line[:k] + "z" + line[k + 1 :] for k in range(60, 300, 12)]  # made-up near lines
    rows = list(enumerate(["pwyvk" * 2 + line[10:], line[:-10] + "rstum" * 2, *changed]))  # the earliest under each key is near none of them
    passed, verify = [], line_dedup._near
    monkeypatch.setattr(line_dedup, "_near", lambda pairs, texts: passed.append(pairs.count()) or verify(pairs, texts))
    found = line_dedup.summary(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.n_near} == set(range(3, len(rows)))
    assert passed == [0]


def test_links_within_large_buckets_are_found(spark):
    """Made-up texts of one template, all too different but for pairs that share some more words."""
    rng = random.Random(5)
    words = [f"w{k}" for k in range(600)]
    rows = []
    for pair in range(40):
        text = list(words)
        for place in rng.sample(range(0, 600, 6), 13):
            text[place] = f"p{pair}"
        rows += [(2 * pair, " ".join(text)), (2 * pair + 1, " ".join([*text[:-1], "end"]))]
    sets = [set(jaccard_join.n_grams(t.encode()).tolist()) for _, t in rows]
    assert all(len(a & b) < 0.8 * len(a | b) for i, a in enumerate(sets) for b in sets[: i - i % 2])
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {d: d - d % 2 for d, _ in rows}
