"""Token counts and ids against the tokenizer libraries, and the round trip through ids."""

import os
import random
import tracemalloc
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

from weir.llm import bpe_codec, token_counts
from weir.llm.byte_bpe import PATTERN, SPLIT, matches_after_space

FOLDER = Path(os.environ["TOKENIZER_DIR"])
RANKS = (FOLDER / "byte_bpe_50k.tiktoken").read_text()
# Made-up texts: white space of all kinds, contractions, special strings, other scripts, long runs.
PARTS = [" ", "  ", "\n", "\t", "\x1c", "\x85", "\u3000", "a", "don't", "'LL", "\u00e9", "12", "\u0663", "!!", "<|endoftext|>", "\u6f22\u5b57", "\U0001f600", " the", "ing"]


def texts() -> list[str | None]:
    rng = random.Random(5)
    made = ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(3000)]
    return [None, "", " ", "ab" * 20_000, "a" * 5000, *made, *made[:5]]


def test_words_after_a_space_are_cut_like_the_pattern_does():
    for piece in ["", "word", "12", "a1", "don't", "'s", "\u00e9t\u00e9", "\u0663", "\u00b2", "end.", "\n", *filter(None, texts())]:
        if " " not in piece:
            assert matches_after_space(piece) == SPLIT.findall(" " + piece)


def test_counts_match_the_library(spark):
    rows = [(i, t, i) for i, t in enumerate(texts())]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(df, (FOLDER / "byte_bpe_50k.json").read_text()).collect()}
    library = Tokenizer.from_file(str(FOLDER / "byte_bpe_50k.json"))
    expected = library.encode_batch([t or "" for t in texts()], add_special_tokens=False)
    assert got == {i: len(e.ids) for i, e in enumerate(expected)}


def test_ids_match_the_library_and_decode_to_the_text(spark):
    df = spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string")
    got = bpe_codec.decode_ids(bpe_codec.encode_texts(df, RANKS), RANKS).collect()
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe_codec.read_ranks(RANKS), special_tokens={})
    for r in got:
        assert list(memoryview(bytes(r.token_ids)).cast("I")) == library.encode_ordinary(r.text or "")
        assert bytes(r.decoded).decode() == (r.text or "")


def test_chunks_share_the_ids_of_their_words(spark, monkeypatch):
    monkeypatch.setattr(bpe_codec, "CHUNK_BYTES", 5_000)
    monkeypatch.setattr(bpe_codec, "REPLAYED_WORDS", 100)
    rows = [(t, i % 3, {"k": i}) for i, t in enumerate(texts()[5:])]
    # Columns named like those inside the operator, and one of a kind that cannot be hashed.
    df = spark.createDataFrame(rows, "text string, chunk int, ids map<string,int>")
    got = bpe_codec.encode_texts(df, RANKS)
    assert got.columns == ["text", "chunk", "ids", "token_ids"]
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe_codec.read_ranks(RANKS), special_tokens={})
    found = sorted((r.ids["k"], r.text, r.chunk, list(memoryview(bytes(r.token_ids)).cast("I"))) for r in got.collect())
    assert found == [(m["k"], t, c, library.encode_ordinary(t)) for t, c, m in rows]


def test_a_merge_of_lower_rank_goes_first():
    # Made-up ranks: joining a+b creates the pair ab+a, which ranks before a+b itself.
    ranks = {bytes([b]): 1000 + b for b in range(256)} | {b"ab": 20, b"aba": 10}
    library = tiktoken.Encoding("own", pat_str=r"\w+", mergeable_ranks=ranks, special_tokens={})
    words = [b"abab", b"ababab", b"xab", b"aabb"]
    packed = bpe_codec.replay_merges(words, bpe_codec.Merges(ranks))
    assert [list(memoryview(p).cast("I")) for p in packed] == [library.encode_ordinary(w.decode()) for w in words]


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert bpe_codec.encode_texts(none, RANKS).collect() == []


def test_a_chunk_and_its_words_take_bounded_memory():
    rng = random.Random(6)
    # Made-up text in which nearly every word is new: the most that a chunk can ask for.
    text = " ".join("".join(rng.choices("abcdefghijklmnop", k=8)) for _ in range(bpe_codec.CHUNK_BYTES // 9))
    tracemalloc.start()
    words = bpe_codec.Words([text], {}, 50)
    known = {w: b"\1\0\0\0" for found in words.unknown.values() for w in found}
    assert len(words.join(known)[0]) == 4 * (text.count(" ") + 1)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 300_000_000
