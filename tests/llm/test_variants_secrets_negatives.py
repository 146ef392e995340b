"""Spelling variants, secrets and hard negatives against plain versions over small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import json
import math
import random

import pytest
from leadscope.llm import secret_scan, spelling_variants
from leadscope.llm.hard_negatives import hard_negatives
from leadscope.llm.spelling_variants import word_counts


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    return any(a[:i] + a[i + (len(a) == len(b)) :] == b[:i] + b[i + 1 :] for i in range(len(b)))


def test_variants_equal_all_pairs(spark):
    draw = random.Random(3)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(5, 9))): draw.choice([2, 3, 40, 900]) for _ in range(300)}
    # Repeated letters, a word around the longest length in the trie, and very long ones.
    words |= {"a" * n: n for n in (9, 10, 11, 63, 64, 65, 66)}
    words |= {"xyz" * 300: 5, "xyz" * 299 + "xy": 70, "xyz" * 150 + "a" + "xyz" * 150: 1, "q" + "xyz" * 300: 700}
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    forms = {}
    for word, found in near.items():
        best = min(found, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 10 * words[word]:
            forms[word] = best

    def root(word):
        return root(forms[word]) if word in forms else word

    want = {(w, forms.get(w), root(w), n, len(near[w]), words.get(forms.get(w))) for w, n in words.items()}
    rows = spark.createDataFrame([*words.items(), (None, 4)], "word string, n long")
    assert {tuple(row) for row in spelling_variants.spelling_variants(rows).collect()} == want
    assert any(form for _, form, *_ in want) and spelling_variants.spelling_variants(rows.limit(0)).count() == 0


def test_crowded_nodes_give_the_same_pairs(spark, monkeypatch):
    words = spark.createDataFrame([(f"prefix{a}{b}", 2) for a in "abcdefgh" for b in "abcdefgh"], "word string, n long")
    want = sorted(spelling_variants.spelling_variants(words).collect())
    monkeypatch.setattr(spelling_variants, "CROWD", 10)
    monkeypatch.setattr(spelling_variants, "BROADCAST_MAX_ROWS", 0)
    assert sorted(spelling_variants.spelling_variants(words).collect()) == want
    assert {row["n_near"] for row in want} == {14}


def test_words_are_counted_over_all_texts(spark):
    docs = spark.createDataFrame([("Über-Straßen STRASSEN strassen",), (None,), ("",), ("strassen\nÜBER ÷÷÷÷÷÷÷",)], "text string")
    counts = {row["word"]: row["n"] for row in word_counts(docs, least_letters=4, least_count=1).collect()}
    assert counts == {"Über": 2, "straßen": 1, "strassen": 3, "÷÷÷÷÷÷÷": 1}


# The keys and tokens below are made up for these tests; no such key exists.


def der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    width = (len(body).bit_length() + 7) // 8
    size = bytes([len(body)]) if len(body) < 128 else bytes([0x80 + width]) + len(body).to_bytes(width, "big")
    return bytes([tag]) + size + body


def made_up_keys() -> list[bytes]:
    number = [der(2, (3 ** (400 + i)).to_bytes(100 + i, "big")) for i in range(8)]
    rsa = der(0x30, der(2, b"\0"), *number)
    algorithm = der(0x30, der(6, b"\x2a\x86\x48"), der(5))
    ssh = b"openssh-key-v1\0" + b"".join(len(x).to_bytes(4, "big") + x for x in (b"none", b"none", b""))
    ssh += (1).to_bytes(4, "big") + b"".join(len(x).to_bytes(4, "big") + x for x in (b"public", b"private" * 20))
    return [rsa, der(0x30, der(2, b"\0"), algorithm, der(4, rsa)), der(0x30, der(2, b"\1"), der(4, b"k" * 32)), ssh]


@pytest.mark.parametrize("key", made_up_keys())
def test_keys_are_found_by_their_nested_lengths(key):
    body = base64.b64encode(key).decode()
    for text in (body, "\n".join(body[i : i + 64] for i in range(0, len(body), 64))):
        found = secret_scan.find_spans(f"ü: {text}\nnext words")
        assert [span for span in found if span[0] == "private_key"] == [("private_key", 3, 3 + len(text))]
    assert not [s for s in secret_scan.find_spans(base64.b64encode(key[:-9]).decode()) if s[0] == "private_key"]
    if key[0] == 0x30:
        assert ("private_key", 1, 1 + 2 * len(key)) in secret_scan.find_spans(f" {key.hex()} ")


def test_tokens_need_a_header_with_an_algorithm():
    def token(header):
        parts = [base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=") for x in (header, {"sub": "me"})]
        return ".".join([*parts, "c2lnbmVk"])

    good, other = token({"alg": "HS256"}), token({"typ": "letter"})
    assert secret_scan.find_spans(f"{good} {other}") == [("signed_token", 0, len(good))]


def test_secrets_by_their_look(spark, tmp_path):
    texts = {
        1: 'Password = "abc123" toKen:short secret=token:abcdefgh',
        2: "AKIA" + "A1" * 8 + " AKIA" + "B" * 15 + " " + "0a" * 12 + " " + "0a" * 11,
        3: None,
        4: "",
        5: "é" * 30 + "api_key=abcdef",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {row["doc_id"]: [tuple(s) for s in row["secrets"]] for row in secret_scan.scan_secrets(docs).collect()}
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    digest = {row["doc_id"]: row for row in secret_scan.document_secrets(spark, str(tmp_path)).collect()}
    assert digest[2]["spans"] == "access:0:20,hex:41:65" and digest[2]["n_access"] == digest[2]["n_hex"] == 1
    assert digest[2]["base_sha256"] == hashlib.sha256(b"access:0:20,hex:41:65").hexdigest()
    assert digest[3]["base_sha256"] == digest[4]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    assert found == {
        1: [("assign", 0, 18)],
        2: [("access", 0, 20), ("hex", 41, 65)],
        3: [],
        4: [],
        5: [("assign", 30, 44)],
    }


def test_hard_negatives_equal_all_scores(spark, monkeypatch):
    draw = random.Random(5)
    centres = [[draw.gauss(0, 40) for _ in range(6)] for _ in range(5)]
    rows = [
        (i, i % 3, [float(round(c + draw.gauss(0, 3 if i % 2 else 30))) for c in centres[draw.randrange(5)]]) for i in range(400)
    ]
    rows += [(i + 400, label, vector) for i, label, vector in rows[:30]]  # ties
    odd = [(900, None, [1.0] * 6), (901, 1, None), (902, 1, [math.nan] * 6), (903, 1, [math.inf] * 6), (904, 1, [None] * 6)]
    from leadscope.llm import hard_negatives as module

    monkeypatch.setattr(module, "BLOCK_ANCHORS", 16)
    monkeypatch.setattr(module, "CHUNK_ROWS", 50)
    want = set()
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, lab) for i, lab, v in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [s for s in scored if s[2] != label and -30 * score <= -100 * s[0] <= -90 * score][:10]
            want |= {(anchor, positive, rank + 1, i, -score, -s) for rank, (s, i, _) in enumerate(inside)}
    docs = spark.createDataFrame(rows + odd, "id long, label int, vector array<double>").repartition(3)
    for broadcast in (32, 0):
        monkeypatch.setattr(module, "MOST_BROADCAST", broadcast)
        assert {tuple(row) for row in hard_negatives(docs, docs.where("id % 10 = 0")).collect()} == want
    assert want and hard_negatives(docs.limit(0), docs.limit(0)).count() == 0
