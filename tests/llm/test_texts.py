"""Operators that judge, search or encode each text."""

import os
import random
import re
import zlib
from base64 import b64encode
from collections import Counter
from urllib.parse import quote

import pytest
import tiktoken
from corpus import SCHEMA, documents
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe, decontaminate, personal_data, quality_classifier, quality_rules, secret_scan
from tillroll.llm.edit_distance import within_edits

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_quality_counts_match_brute_force(spark):
    rows = documents()
    found = quality_rules.judge(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = []
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected.append((doc_id, len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated), failed))
    names = "doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words", "base_failed"
    assert sorted(map(repr, expected)) == sorted(repr(tuple(r[n] for n in names)) for r in found)
    assert all(not r.kept for r in found if r.base_failed)


def test_accepted_documents_keep_their_columns(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    kept = quality_rules.judge(docs).where("kept").count()
    assert quality_rules.accepted(docs).columns == docs.columns and quality_rules.accepted(docs).count() == kept


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.environ["TOKENIZER_DIR"])


def test_encoding_equals_the_public_library_and_decodes(spark, ranks):
    reference = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.encoder(ranks).vocabulary.ranks, special_tokens={})
    rng = random.Random(1)
    odd = ["".join(rng.choices(["the", "ing", " ", "  ", "\n", "\x1c", "é", "漢", "²", "9", "'s", "_", "𝔸"], k=12)) for _ in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*odd, None, "", "<|endoftext|>", "ab" * 3000])], "doc_id long, text string")
    encoded = byte_bpe.encode(docs, ranks)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in encoded.collect():
        expected = reference.encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(expected) and r.ids == b"".join(i.to_bytes(4, "little") for i in expected)
    assert all(bytes(r.text).decode() == texts[r.doc_id] for r in byte_bpe.decode(encoded, ranks).collect())


def test_edited_prefix_tables_equal_new_ones(ranks):
    vocabulary, rng = byte_bpe.encoder(ranks).vocabulary, random.Random(4)
    for _ in range(300):
        data, new = (bytes(rng.choices(b"theingor s", k=rng.randint(0, n))) for n in (400, 6))
        start = rng.randint(0, len(data))
        end = rng.randint(start, min(len(data), start + 9))
        edited = byte_bpe.Prefixes(vocabulary, data)
        edited.replace(start, end, new)
        assert edited.last == byte_bpe.Prefixes(vocabulary, data[:start] + new + data[end:]).last


def test_secrets_are_found_through_nested_layers(spark):
    # credentials made up for this test
    plain = 'x API_KEY = "abcd1234efgh" and AKIAABCDEFGHIJKL, ' + "0123456789abcdef" * 2
    inner = "password=hunter2hunter2"
    layers = [b64encode(zlib.compress(inner.encode())).decode(), quote(b64encode(inner.encode()).decode() + "==", safe=""), b64encode(b64encode(inner.encode())).decode()]
    escaped = "".join(f"\\u{ord(c):04x}" for c in inner)
    rows = [(0, plain), (1, None), (2, ""), (3, "password: token: abcdefgh1")] + [(4 + i, f"see {x} here") for i, x in enumerate([*layers, escaped])]
    found = {r.doc_id: r for r in secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[0].n_assign, found[0].n_access, found[0].n_hex) == (1, 1, 1)
    places = [("assign", 'API_KEY = "abcd1234efgh'), ("access", "AKIAABCDEFGHIJKL"), ("hex", "0123456789abcdef" * 2)]
    assert found[0].spans == ",".join(f"{k}:{plain.index(x)}:{plain.index(x) + len(x)}" for k, x in places)
    assert found[1].spans == found[2].spans == found[3].spans == ""
    for i, layer in enumerate([*layers, escaped]):
        assert found[4 + i].n_assign == 0 and found[4 + i].spans == f"assign:4:{4 + len(layer)}"


def test_candidates_hold_four_digits_in_one_word():
    # made-up handles and numbers
    text = "room a1 has 3 beds and 44 seats for id-12x34 or @someone"
    assert personal_data.CANDIDATE.findall(text) == ["id-12x34", "@someone"]


def test_shapes_of_personal_data():
    # identifiers made up for this test
    cases = {
        "to a.b@c.example.com_x@y.zz now": [(3, 0, 20), (20, 0, 27)],
        "1.2.3.4.5 and 300.1.1.1": [(0, 1, 7)],
        "card 4111 1111-1111 1111.": [(5, 2, 24)],
        "card 4111 1111-1111 1112.": [],
        "+1 (212) 555-0100 ok": [(0, 3, 17)],
        "@ a@ @b.c a@b": [],
        "9" * 5000: [],
    }
    assert {text: personal_data.known_shapes(text) for text in cases} == cases


def test_trusted_patterns_reveal_unseen_identifiers(spark):
    # members are made up for this test
    rows = [(i, f"please contact member u{i}@mail.example.com soon") for i in range(12)]
    rows += [(20, "please contact member jo@intranet soon"), (21, "we met at jo@home"), (22, None), (23, "")]
    found = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[20].n_email == 0 and found[20].spans == "email:22:33"
    assert found[0].spans == "email:22:41" and found[21].spans == found[22].spans == found[23].spans == ""


def test_leaks_survive_substituted_words(spark):
    rng = random.Random(3)
    item = [f"w{rng.randint(0, 999)}" for _ in range(30)]
    changed = ["other" if i % 9 == 4 else w for i, w in enumerate(item)]
    filler = " ".join(f"f{i}" for i in range(40))
    rows = [(0, filler), (1, f"{filler} {' '.join(item)}"), (2, f"{' '.join(changed).upper()} {filler}"), (3, None), (4, " ".join(item[:12])), (None, " ".join(item))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short"), (7, " ".join(item))], "item_id long, text string")
    docs = docs.withColumns({name: F.lit(1) for name in ("n", "shift", "item_id", "words")})
    assert {(r.doc_id, r.item_id) for r in decontaminate.leaks(docs, benchmark).collect()} == {(1, 7), (2, 7)}
    assert sorted(map(repr, (r.doc_id for r in decontaminate.clean(docs, benchmark).collect()))) == ["0", "3", "4", "None"]


def test_held_out_documents_are_classified_well(spark, sf):
    docs, labels = (spark.read.parquet(f"{sf}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality_classifier.classify(docs, labels).join(labels, "doc_id").where("held_out")
    right, n = scored.agg(F.count_if(F.col("predicted") == F.col("quality")), F.count("*")).first()
    assert n > 50 and right >= 0.95 * n


def test_classifier_scores_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    none = spark.createDataFrame([], "doc_id long, quality int")
    scores = [r.score for r in quality_classifier.classify(docs, none).collect()]
    assert len(scores) == docs.count() and all(abs(s - 0.5) < 1e-6 for s in scores)


def test_bounded_edit_distance_agrees_with_levenshtein(spark):
    rng = random.Random(9)
    pairs = [tuple("".join(rng.choices("abé", k=rng.randint(0, 9))) for _ in range(2)) for _ in range(1500)]
    table = spark.createDataFrame(pairs, "a string, b string")
    for most in (1, 3):
        assert table.where(within_edits(F.col("a"), F.col("b"), most) != (F.levenshtein("a", "b") <= most)).count() == 0
