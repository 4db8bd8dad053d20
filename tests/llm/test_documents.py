"""Operators on documents against plain Python, on small made-up texts with odd rows."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pytest
import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from weir.llm import chunks, fingerprints, jaccard_join, language_model, line_dedup, mixing, quality, queries

SCHEMA = "doc_id long, text string"


def components(links, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def near_copies(rng, n, size, changes):
    """Made-up texts: ``n`` copies of one text with up to ``changes`` words replaced."""
    base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
    for _ in range(n):
        words = list(base)
        for _ in range(rng.randint(0, changes)):
            words[rng.randrange(size)] = f"x{rng.randrange(10**6)}"
        yield " ".join(words)


def test_jaccard_join_finds_exactly_the_links(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "ONE", "one two", "\u00c9t\u00e9 a b c d", "\u00e9t\u00e9 a b c d"]
    for n, size, changes in ((60, 80, 4), (5, 60, 3), (2, 300, 12), (25, 30, 2)):
        texts += near_copies(rng, n, size, changes)
    docs = dict(enumerate(texts))
    sets = {}
    for i, t in docs.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    links = [(a, b) for a in docs for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = components(links, docs)
    rows = [*docs.items(), (20, docs[20])]
    got = jaccard_join.link_documents(spark.createDataFrame(rows, SCHEMA), words=4, percent=85).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), expected[i]) for i in docs}


def test_line_dedup_keeps_the_last_holder(spark):
    line = "A line that many documents share"
    docs = {1: f"own\n {line}\n\n{line}", 2: f"{line.upper()}\t\nrest", 3: f"{line}\n{line}\nend", 4: "short\nshort", 5: None, 6: "", 7: "short\n"}
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_repeated_lines(spark.createDataFrame([*docs.items()], SCHEMA)).collect()}
    assert got == {
        1: ("own\n", 4, 2), 2: ("rest", 2, 1), 3: (docs[3], 3, 0), 4: (docs[4], 2, 0), 5: ("", 1, 0), 6: ("", 1, 0), 7: ("short\n", 2, 0),
    }


def test_mix_reaches_capped_targets(spark):
    rng = random.Random(1)
    # Source "b" is too small for its weight; its excess goes to the others.
    rows = [(i, s, rng.randint(0, 30)) for i, s in enumerate(["a"] * 500 + ["b"] * 20 + [None] * 300)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weights = spark.createDataFrame([("a", 1), ("b", 5), (None, 1)], "source string, weight int")
    total = defaultdict(int)
    for _, s, n in rows:
        total[s] += n
    plan = mixing.plan_mix(sizes, weights, budget_share=1.0)
    targets = {r.source: r.target for r in plan.collect()}
    rest = (sum(total.values()) - 2 * total["b"]) / 2
    assert targets == pytest.approx({"a": rest, "b": 2 * total["b"], None: rest})
    taken = defaultdict(int)
    first = mixing.copies_taken(sizes, plan).collect()
    for r in first:
        assert 0 <= r.n_copies <= 2
        taken[r.source] += r.size * r.n_copies
    assert all(abs(taken[s] - targets[s]) <= 15 for s in targets)
    assert sorted(map(str, first)) == sorted(map(str, mixing.copies_taken(sizes, plan).collect()))


def test_pipeline_takes_as_much_as_the_mix_of_documents(spark, tmp_path):
    # Made-up texts of one to nine words from three sources.
    rows = [(i, "word " * (1 + i % 9), "en", "abc"[i % 3], 5 * (1 + i % 9)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    expected = {r.doc_id: r.taken // r.size for r in queries.mix_documents(spark, str(tmp_path)).collect() if r.taken}
    got = Counter(r.doc_id for r in corpus_pipeline.mix_sources(spark, docs, str(tmp_path)).collect())
    assert got == expected
    assert sum(n * (1 + i % 9) for i, n in got.items()) == pytest.approx(1.5 * sum(1 + i % 9 for i in range(300)), abs=15)


def test_fingerprints_follow_edits_and_order(spark):
    rng = random.Random(2)
    words = [f"w{rng.randrange(4000)}" for _ in range(1500)]
    texts = [" ".join(words), "  ".join(words), " ".join([*words[:1400], *"abcdefgh"]), " ".join(words[750:] + words[:750]), " ".join(reversed(words)), None, "", "one", "a a a a a a"]
    rows = fingerprints.fingerprint_texts(spark.createDataFrame([*enumerate(texts)], SCHEMA)).select("doc_id", "signature")
    base = rows.where("doc_id = 0").select(F.col("signature").alias("base"))
    like = {r.doc_id: r.x for r in rows.crossJoin(base).select("doc_id", fingerprints.likeness(F.col("signature"), F.col("base")).alias("x")).collect()}
    assert like[0] == like[1] == 1 and like[2] > 0.6 and like[2] > like[3] > like[4] and like[4] < 0.1
    found = {r.doc_id: r.signature for r in rows.collect()}
    assert found[5] == found[6] == [] and len(found[7]) == 1 and len(found[8]) > 1


def test_language_model_matches_plain_counts(spark):
    from math import log10

    docs = {1: "the cat sat", 2: "The cat ran", 3: "the dog sat", 4: "a cat sat", 5: None, 6: "\u00c9 zebra"}
    training = {1, 2, 3, 5}
    tokens = {i: [*(t or "").replace("The", "the").split(), "</s>"] for i, t in docs.items()}
    one, two = defaultdict(int), defaultdict(int)
    for i in training:
        for a, b in zip(["</s>", *tokens[i]], tokens[i]):
            one[b] += 1
            two[a, b] += 1
    norm = sum(one.values()) + 0.1 * (len(one) + 1)
    p = lambda w: (one.get(w, 0) + 0.1) / norm
    got = language_model.score_texts(spark.createDataFrame([*docs.items()], SCHEMA), F.col("doc_id").isin(*training), order=2, prior=2.0).collect()
    assert len(got) == len(docs)
    for r in got:
        t = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(w in one for w in t), sum(one.values()))
        assert r.base_score == pytest.approx(sum(log10(p(w)) for w in t))
        assert r.score == pytest.approx(sum(log10((two.get((a, b), 0) + 2 * p(b)) / (one.get(a, 0) + 2)) for a, b in zip(["</s>", *t], t)))


@pytest.mark.parametrize("order", [3, 4])
def test_language_model_fails_over_to_shorter_contexts(spark, order):
    from math import log10

    # Made-up texts; some repeat long runs, others share only their last words.
    docs = {1: "a b c d", 2: "a b c e", 3: "x b c d", 4: "a b", 5: "", 6: "a", 7: "a b c d", 8: "y b c d e", 9: "b c a b c d"}
    training = {1, 2, 3, 4, 5, 6}
    texts = {i: ["</s>", *t.split(), "</s>"] for i, t in docs.items()}
    arcs = defaultdict(Counter)
    for i in training:
        for at in range(1, len(texts[i])):
            for begin in range(max(0, at - order + 1), at + 1):
                arcs[tuple(texts[i][begin:at])][texts[i][at]] += 1
    root = arcs[()]

    def p(context, word):
        if not context:
            return (root[word] + 0.1) / (root.total() + 0.1 * (len(root) + 1))
        state = arcs.get(context, Counter())
        return (state[word] + 2 * p(context[1:], word)) / (state.total() + 2)

    got = language_model.score_texts(spark.createDataFrame([*docs.items()], SCHEMA), F.col("doc_id").isin(*training), order=order, prior=2.0).collect()
    assert len(got) == len(docs)
    for r in got:
        t = texts[r.doc_id]
        assert r.score == pytest.approx(sum(log10(p(tuple(t[max(0, at - order + 1) : at]), t[at])) for at in range(1, len(t))))


def test_language_model_is_the_same_in_any_number_of_chunks(spark, monkeypatch):
    rng = random.Random(8)
    # Made-up texts: few words, so that chunks share many runs, and some words of one text alone.
    texts = [" ".join(rng.choices([*"abcdefghijkl", f"w{i}"], k=rng.randint(0, 60))) for i in range(600)]
    docs = spark.createDataFrame([*enumerate([*texts, None, texts[0]])], SCHEMA)
    score = lambda: {r.doc_id: r.asDict() for r in language_model.score_texts(docs, F.col("doc_id") % 7 != 0).collect()}
    whole = score()
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 9_000)
    monkeypatch.setattr(chunks, "SLICE_BYTES", 500)
    cut = score()
    assert len(whole) == len(cut) == 602
    for i, row in whole.items():
        assert cut[i] == pytest.approx(row)


def test_chunks_hold_all_rows_in_less_space(spark):
    # Made-up texts, some of them equal.
    rows = [(i % 900, f"line {i % 900} of the log says nothing new " * 20) for i in range(1000)]
    dealt = chunks.in_chunks(spark.createDataFrame(rows, SCHEMA), 4).collect()
    assert {r.chunk for r in dealt} == {0, 1, 2, 3}
    found = chunks.rows_of(pa.table({"rows": [bytes(r.rows) for r in dealt]}))
    assert sorted(zip(found["doc_id"].to_pylist(), found["text"].to_pylist())) == sorted(rows)
    assert sum(len(r.rows) for r in dealt) < sum(len(t) for _, t in rows) / 4


def test_quality_classifier_on_held_out_texts(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(1, 9)))
    good = [" ".join(word() for _ in range(rng.randint(5, 300))) + "." for _ in range(120)]
    poor = [" ".join(word().upper() + "!!" for _ in range(rng.randint(5, 300))) for _ in range(60)]
    rows = [(i, t) for i, t in enumerate([*good, *poor, None, ""])]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(0, 180, 2)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
    assert len(scores) == 182 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == (i < 120) for i in range(1, 180, 2)) >= 88
    unlabelled = quality.fit_quality(docs, labels.limit(0))
    assert {r.score for r in quality.score_quality(docs, unlabelled).collect()} == {0.5}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert line_dedup.drop_repeated_lines(none).collect() == []
    assert jaccard_join.link_documents(none).collect() == []
    assert language_model.score_texts(none, F.lit(True)).collect() == []
    assert fingerprints.fingerprint_texts(none).collect() == []


def test_memory_for_run_sets_does_not_grow_with_the_batch():
    def peak(n: int) -> int:
        texts = pa.array([f"made up text {i} " * 100 for i in range(n)])
        tracemalloc.start()
        assert sum(len(s) > 0 for s in jaccard_join.run_sets(texts, 4)) == n
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    peak(1000)  # tables that are kept are made once
    assert peak(16_000) < 1.5 * peak(2000)


def test_bitmaps_never_understate_what_sets_share():
    rng = np.random.default_rng(1)
    numbers = lambda n: rng.integers(-(2**63), 2**63 - 1, n)
    for _ in range(500):
        one = np.unique(numbers(rng.integers(0, 900)))
        two = np.unique(np.concatenate([one[: rng.integers(0, len(one) + 1)], numbers(rng.integers(0, 900))]))
        most = jaccard_join.most_in_common(jaccard_join.parities(one), jaccard_join.parities(two), len(one) + len(two))
        assert most >= len(np.intersect1d(one, two))
    assert jaccard_join.most_in_common(jaccard_join.parities(one), jaccard_join.parities(one), 2 * len(one)) == len(one)
