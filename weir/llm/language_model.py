"""Log-probabilities of texts under a smoothed model of word runs, as a backoff automaton.

The states of the automaton are the contexts seen in training: runs of up to ``order - 1`` words. A
state has an arc for every word that followed it there, and a failure arc, weighted with what
smoothing leaves for unseen words, to the context without its first word, and so on to the root,
whose arcs are the single words. A text is read once from left to right: each word is found on an
arc of the current state or, over failure arcs, of a shorter context, and the weights are added.

The model grows with the corpus and fits no single machine, so it is kept in ranges of hashed keys.
Documents are grouped into chunks. A chunk asks the ranges for the states and arcs that its own
texts can visit, each once, and gets back how often training saw them: the part of the automaton
that the chunk needs. Most runs are in one chunk only, where their count is complete. So chunks first
compare short keys, a quarter of the size, and then ask only for runs that another chunk may have.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weir.llm.chunks import in_chunks, pack, rows_of, unpack
from weir.llm.expressions import text_or_empty
from weir.llm.hashed_words import MIX, hash_words, mixed

#: Bytes of text in a chunk times the order of the model, as each word has a key for every length of
#: run; at most about as many are behind the keys of a range.
CHUNK_BYTES = 24_000_000
#: Stands for the end of a text, and for its beginning as the state before the first word.
END = np.uint64(0x5BD1E995CAFEF00D)


def keys_of(texts: pa.Array | pa.ChunkedArray, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Keys of the runs of 1, 2, ... ``order`` words that end at each word of all texts, and where each text begins.

    Every text ends with END, which also stands before its first word. Runs that would begin
    earlier have the key 0.
    """
    found, counts = hash_words(texts)
    starts = np.cumsum(counts + 1) - counts - 1
    words = np.full(len(found) + len(counts), END, np.uint64)
    inside = np.ones(len(words), bool)
    inside[starts + counts] = False
    words[inside] = found
    at = np.arange(len(words)) - np.repeat(starts, counts + 1)
    runs = [words]
    for length in range(2, order + 1):
        before = np.concatenate([[END], runs[-1][:-1]]).astype(np.uint64)
        runs.append(np.where(at >= length - 2, mixed(before * MIX ^ words), np.uint64(0)))
    return runs, starts


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text: str = "text", order: int = 3, prior: float = 40.0, floor: float = 0.1) -> DataFrame:
    """One row per document: ``id_col, training, n_tokens, n_known, train_tokens, base_score, score``.

    The model learns from the rows for which ``training`` is true. A text's tokens are its words
    (A-Z in lower case) and one end. ``base_score`` is the log10 probability under single words
    alone, each counted ``floor`` times more than seen; ``score`` is that of the automaton, in which
    an arc's probability is ``(count + prior * p) / (state's count + prior)``, with ``p`` that of the
    word after the next shorter context. Runs have up to ``order`` words. ``n_known`` counts tokens
    seen in training. NULL and empty texts are just an end. Repeated rows count and
    are scored one by one. Without training rows, both scores are those of a single unseen word.
    """
    body = text_or_empty(F.col(f"`{text}`"))
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), body.alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size * order / CHUNK_BYTES))
    # Ranges are cut by the upper bits of the keys.
    bits = max(1, math.ceil(math.log2(parts)))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (words,), _ = keys_of(batch.column(0), 1)
            found, n = np.unique(words.view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["word", "n"])

    words = rows.where("training").select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    distinct, train_tokens = (x or 0 for x in words.agg(F.count(F.lit(1)), F.sum("n")).first())
    norm = train_tokens + floor * (distinct + 1)

    chunked = in_chunks(rows, parts)
    # About four times as many short keys as bytes of text, so that few runs share one by chance.
    short = np.uint64(max(0, min(62 - int(size).bit_length(), 64 - bits)))

    def cut(keys: np.ndarray) -> tuple[list[int], list[slice]]:
        """The ranges that sorted ``keys`` fall into, and the place of each range among them."""
        borders = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
        filled = np.nonzero(np.diff(borders))[0].tolist()
        return filled, [slice(borders[r], borders[r + 1]) for r in filled]

    def steps(keys: np.ndarray) -> bytes:
        return pack(np.diff(keys, prepend=np.uint64(0)))

    def keys_in(packed: bytes) -> np.ndarray:
        return np.cumsum(unpack(packed, np.uint64), dtype=np.uint64)

    def count_runs(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The runs and starts of ``keys_of``, their distinct keys with END, the place of every run among these, and the counts in training texts."""
        runs, starts = keys_of(table["text"], order)
        learns = np.repeat(table["training"].to_numpy(), np.diff(np.append(starts, len(runs[0]))))
        keys, place = np.unique(np.concatenate([*runs, [END]]), return_inverse=True)
        return runs, starts, keys, place, np.bincount(place, np.concatenate([*[learns] * order, [False]]), len(keys)).astype(np.uint32)

    def show(table: pa.Table) -> pa.Table:
        """The short keys of a chunk's runs, by range."""
        runs, _ = keys_of(rows_of(table)["text"], order)
        keys = np.sort(np.concatenate([*runs, [END]]) >> short)
        keys = keys[np.append(True, keys[1:] != keys[:-1])]
        filled, places = cut(keys << short)
        first = [np.uint64(r << 64 - bits) >> short for r in filled]
        return pa.table({"chunk": pa.array([table["chunk"][0].as_py()] * len(filled), pa.int32()), "range": pa.array(filled, pa.int32()), "keys": [steps(keys[p] - f) for p, f in zip(places, first)]})

    def compare(table: pa.Table) -> pa.Table:
        """Which short keys of each chunk another chunk has too, one bit each."""
        keys = [keys_in(k) for k in table["keys"].to_pylist()]
        _, place, chunks = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
        shared = np.split(chunks[place] > 1, np.cumsum([len(k) for k in keys])[:-1])
        return pa.table({"chunk": table["chunk"], "range": table["range"], "shared": [pack(np.packbits(s)) for s in shared]})

    def ask(table: pa.Table, compared: pa.Table) -> pa.Table:
        """The keys that a chunk shares, by range, with their counts in its training texts."""
        _, _, keys, _, counts = count_runs(rows_of(table))
        brief, place = np.unique(keys >> short, return_inverse=True)
        bits_of = dict(zip(compared["range"].to_pylist(), compared["shared"].to_pylist()))
        filled, places = cut(brief << short)
        shared = np.concatenate([np.unpackbits(unpack(bits_of[r], np.uint8), count=p.stop - p.start) for r, p in zip(filled, places)]).astype(bool)[place]
        filled, places = cut(keys)
        asked = [keys[p][shared[p]] for p in places]
        return pa.table({
            "chunk": pa.array([table["chunk"][0].as_py()] * len(filled), pa.int32()), "range": pa.array(filled, pa.int32()),
            "shared": [pack(np.packbits(shared[p])) for p in places],
            "keys": [steps(k - np.uint64(r << 64 - bits)) for r, k in zip(filled, asked)], "counts": [pack(counts[p][shared[p]]) for p in places],
        })

    def answer(table: pa.Table) -> pa.Table:
        """The counts of all chunks added up, for each chunk in the order of its keys."""
        keys = [keys_in(k) for k in table["keys"].to_pylist()]
        counts = np.concatenate([unpack(c, np.uint32) for c in table["counts"].to_pylist()])
        _, place = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(place, counts)[place].astype(np.uint64)
        borders = np.cumsum([len(k) for k in keys])[:-1]
        return pa.table({"chunk": table["chunk"], "range": table["range"], "shared": table["shared"], "totals": [pack(t) for t in np.split(totals, borders)]})

    def read(table: pa.Table, answers: pa.Table) -> pa.Table:
        """Read all texts of a chunk at once, each position in the state that the words before it lead to."""
        table = rows_of(table)
        runs, starts, keys, place, counts = count_runs(table)
        totals = counts.astype(float)  # complete for the runs that no other chunk has
        found = {r: (shared, t) for r, shared, t in zip(*(answers[c].to_pylist() for c in ("range", "shared", "totals")))}
        for r, at in zip(*cut(keys)):
            shared, of_all = found[r]
            totals[at][np.unpackbits(unpack(shared, np.uint8), count=at.stop - at.start).astype(bool)] = unpack(of_all, np.uint64)
        word, end = totals[place[: len(runs[0])]], totals[place[-1]]
        weight = root = (word + floor) / norm
        shorter = word
        # From the root to longer contexts: where a context has no arc for the word, its failure arc counts.
        for run, at in zip(runs[1:], np.split(place[:-1], order)[1:]):
            state, arc = np.concatenate([[end], shorter[:-1]]), totals[at]
            weight = np.where(run > 0, (arc + prior * weight) / (state + prior), weight)
            shorter = arc
        add = lambda values: np.add.reduceat(values, starts)
        return pa.table({
            "id": table["id"], "training": table["training"],
            "n_tokens": pa.array(np.diff(np.append(starts, len(word)))), "n_known": pa.array(add((word > 0).astype(np.int64))),
            "base_score": pa.array(add(np.log10(root))), "score": pa.array(add(np.log10(weight))),
        })

    shown = chunked.groupBy("chunk").applyInArrow(show, "chunk int, range int, keys binary")
    compared = shown.groupBy("range").applyInArrow(compare, "chunk int, range int, shared binary")
    asked = chunked.groupBy("chunk").cogroup(compared.groupBy("chunk")).applyInArrow(ask, "chunk int, range int, shared binary, keys binary, counts binary")
    answered = asked.groupBy("range").applyInArrow(answer, "chunk int, range int, shared binary, totals binary")
    id_type = rows.schema["id"].dataType.simpleString()
    scored = chunked.groupBy("chunk").cogroup(answered.groupBy("chunk")).applyInArrow(
        read, f"id {id_type}, training boolean, n_tokens bigint, n_known bigint, base_score double, score double"
    )
    return scored.select(F.col("id").alias(id_col), "training", "n_tokens", "n_known", F.lit(train_tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
