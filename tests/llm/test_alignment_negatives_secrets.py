"""Token alignment, hard negatives and secret scans against plain Python over small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from weir.llm import hard_negatives, secrets, token_alignment
from weir.llm.token_counts import byte_symbols

TEXTS = [
    (1, "The quick brown fox, jumping over 12 lazy dogs."), (2, "the  quick\tbrown\n\nfox  "), (3, None), (4, ""),
    (5, "Straße naïve 日本語 emoji 🙂 <|endoftext|> <s>"), (6, "a mark ▁ that one side reads as a space"), (7, " "),
    (8, "no" * 3000), (None, "the quick brown fox"), (1, "The quick brown fox, jumping over 12 lazy dogs."),
]


def expected_alignment(texts: list[str | None]) -> list[tuple]:
    """Token by token, with the libraries of both tokenizers and without windows."""
    folder = Path(os.environ["TOKENIZER_DIR"])
    first = Tokenizer.from_file(str(folder / "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=str(folder / "piece_bpe_32k.model"))
    byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
    results, held = [], Counter()
    for text in texts:
        a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text or "")]
        if not text or any(b"".join(x for _, x in side) != (" " + text).encode() for side in (a, b)):
            results.append(None)
            continue
        ends = [{end: k for k, end in enumerate(accumulate(len(x) for _, x in side), 1)} for side in (a, b)]
        groups, i, k = [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append(([t for t, _ in a[i : ends[0][end]]], [t for t, _ in b[k : ends[1][end]]]))
            i, k = ends[0][end], ends[1][end]
        links = Counter((x, y) for left, right in groups for x in left for y in right)
        held.update(links.keys())
        results.append((len(a), len(b), groups, links))
    best = Counter()
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    return [
        (0, 0, 0, 0, 0, 0, "") if r is None else (
            r[0], r[1], len(r[2]), r[3].total(), sum(n for p, n in r[3].items() if held[p] == best[p[0]]), sum(n * held[p] for p, n in r[3].items()),
            ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in r[2]),
        )
        for r in results
    ]


def align(docs):
    folder = Path(os.environ["TOKENIZER_DIR"])
    files = (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"), (folder / "piece_bpe_32k.model").read_bytes()
    return token_alignment.count_links(token_alignment.align_tokens(docs, *files))


def test_alignment_matches_both_libraries(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_PAIRS", 10)
    docs = spark.createDataFrame([(i, t, "kept", 7) for i, t in TEXTS], "doc_id long, text string, source string, n_links int").repartition(3)
    got = align(docs).select("doc_id", "text", "source", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups").collect()
    want = [(i, t, "kept", *r) for (i, t), r in zip(TEXTS, expected_alignment([t for _, t in TEXTS]))]
    assert Counter(map(tuple, got)) == Counter(want)


def test_words_are_encoded_once_for_all_texts(monkeypatch):
    folder = Path(os.environ["TOKENIZER_DIR"])
    aligner = token_alignment.Aligner((folder / "byte_bpe_50k.json").read_text(encoding="utf-8"), (folder / "piece_bpe_32k.model").read_bytes())
    encoded = []
    encode = aligner.first.encode
    monkeypatch.setattr(aligner.first, "encode", lambda text: encoded.append(text) or encode(text))
    first, second, crossed = aligner.align(["red fox", "fox red fox", "red  fox"])
    assert encoded[0] == " fox red" and len(encoded) == 2  # the text with two spaces is encoded as a whole
    assert second == [first[1], first[0], first[1]] and crossed[0] == first[0]
    monkeypatch.setattr(token_alignment, "MOST_REMEMBERED", 0)
    assert [*aligner.align(["red"]), *aligner.align(["red fox"])] == [[first[0]], first]
    assert len(encoded) == 3  # "fox" was forgotten, "red" was not


def test_alignment_of_long_white_space_and_of_no_rows(spark):
    long = "a" + " \n" * 800_000 + "b"
    row = align(spark.createDataFrame([(long,)], "text string")).first()
    assert row["n_a"] > 2 and row["n_groups"] > 2
    assert align(spark.createDataFrame([], "text string")).count() == 0


def expected_negatives(rows: list[tuple]) -> Counter:
    whole = [
        (i, label, [math.floor(256 * x) for x in vector]) for i, label, vector in rows
        if i is not None and label is not None and vector and all(x is not None and math.isfinite(x) for x in vector)
    ]
    found = Counter()
    for at, (anchor, label, vector) in enumerate(whole):
        if anchor % 10:
            continue
        ranked = sorted((-sum(map(int.__mul__, vector, v)), i, kind) for n, (i, kind, v) in enumerate(whole) if n != at and len(v) == len(vector))
        for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fitting = [r for r in ranked if r[2] != label and 80 * -score <= 100 * -r[0] <= 100 * -score][:5]
            found.update((anchor, positive, n, i, -score, -s) for n, (s, i, _) in enumerate(fitting, 1))
    return found


def test_negatives_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS", 120)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 40)
    rng = random.Random(5)
    rows = [(i, rng.randrange(3), [round(rng.gauss(0.2, 0.3), 1) for _ in range(4)]) for i in range(-50, 200)]
    rows += [(i, rng.randrange(3), [0.5, 0.25, 0.0, 0.125]) for i in range(300, 360)]  # many ties
    rows += [(400, None, [1.0] * 4), (401, 1, None), (402, 1, [math.nan] * 4), (403, 1, [1.0, None, 0.0, 0.0]), (None, 1, [1.0] * 4)]
    rows += [(410, 1, [0.5, 0.5]), (411, 2, [0.5, 0.5]), (412, 1, [0.5, 0.4]), (413, 1, []), (10, 0, [0.1] * 4), (10, 2, [0.9] * 4)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<double>, score string")
    got = list(map(tuple, hard_negatives.mine_negatives(table, F.col("vec_id") % 10 == 0).collect()))
    assert len(got) > 100
    assert Counter(got) == expected_negatives(rows)
    assert hard_negatives.mine_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_negatives_come_from_every_block(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS", 300)
    rng = random.Random(7)
    rows = [(i, rng.randrange(3), [rng.gauss(0.2, 0.3) for _ in range(6)]) for i in range(200)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    joined = "spark.sql.adaptive.coalescePartitions.enabled"  # small partitions stay apart, as those of large tables do
    before = spark.conf.get(joined)
    spark.conf.set(joined, "false")
    try:
        got = Counter(map(tuple, hard_negatives.mine_negatives(table, F.col("vec_id") % 10 == 0).collect()))
    finally:
        spark.conf.set(joined, before)
    assert got == expected_negatives(rows)


@pytest.mark.parametrize("length", [1e5, 1e6])
def test_negatives_of_long_vectors_and_repeated_ids(spark, length):
    rng = random.Random(6)
    rows = [(i, rng.randrange(3), [rng.gauss(0.2, 0.3) * (length if i % 3 else 1) for _ in range(6)]) for i in range(120)]
    rows += rows[::9]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    got = Counter(map(tuple, hard_negatives.mine_negatives(table, F.col("vec_id") % 10 == 0).collect()))
    assert got == expected_negatives(rows) and got


# Invented credentials; none of them opens anything.
@pytest.mark.parametrize(("text", "spans"), [
    (None, []),
    ("", []),
    ("password: hunter22 and TOKEN='abc'", [("assign", 0, 18)]),
    ("secret=token: abcdef", []),
    ("🙂 api_key = \"Zx9/Qm-1\"", [("assign", 2, 21)]),
    ("AKIA" + "Q7ZX" * 4 + " AKIASHORT", [("access", 0, 20)]),
    ("id " + "0123456789abcdef" * 2, [("hex", 3, 35)]),
    ("x=q8Zt3LpV0sKd7RwYb2Nf", [("entropy", 0, 22)]),
    ("Donaudampfschifffahrtsgesellschaft some-long-name-of-2024/03/15", []),
    ("123e4567-e89b-12d3-a456-426614174000", []),
    ("q8Zt3LpV0sKd7RwYb2NfEXAMPLE", []),
])
def test_secrets_of_made_up_texts(spark, text, spans):
    row = spark.createDataFrame([(text, "kept")], "text string, found string").withColumn("found", secrets.find_secrets(F.col("text"))).first()
    assert [tuple(s) for s in row["found"]] == spans


def test_entropy_of_each_window_matches_its_definition():
    rng = random.Random(3)
    for _ in range(200):
        run = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789"[: rng.randrange(2, 36)], k=rng.randrange(20, 90)))
        entropy = lambda w: -sum(n / len(w) * math.log2(n / len(w)) for n in Counter(w).values())
        marked = {k for s in range(len(run) - 19) if entropy(run[s : s + 20]) >= 3.5 for k in range(s, s + 20)}
        found = list(secrets.random_stretches(run, 3.5))
        assert {k for a, b in found for k in range(a, b)} == marked
        assert all(a[1] <= b[0] for a, b in zip(found, found[1:]))


def test_base_findings_match_the_plain_patterns():
    rng = random.Random(7)
    parts = ["password", "token", "Secret", "api_key", "=", ": ", "'", '"', " ", "abc12", "zz9/Q+", "AKIA", "ABCDEFGH12", "0a1b2c3d", "deadbeef", "ſecret"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=12))
        assigned = [(m.start(), 0, m.end()) for m in secrets.ASSIGNED.finditer(text) if len(m[2]) >= 6]
        access = [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        hexes = [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [s for s in secrets.secrets_of(text, []) if s[1] < 3] == sorted(assigned + access + hexes)
