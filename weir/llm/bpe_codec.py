"""Byte-level BPE encoding of texts to token ids, and decoding.

The merges are replayed over the distinct words of the whole corpus, as in training: an inverted
index leads from a mergeable pair to its positions in all words, the ranks are taken in order, and
each merge touches only the pairs beside it.

No machine holds all words of a large corpus, so Spark partitions them. Documents are grouped into
chunks; a chunk asks for the ids of each of its words once, equal words of all chunks meet in one
bucket and are merged once, and the chunk puts its texts together from the ids it gets back. There
are as many buckets as chunks, and never more rows between them than words asked for.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from heapq import heappop, heappush
from itertools import accumulate, chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weir.llm.byte_bpe import SPLIT, matches_after_space, pieces
from weir.llm.chunks import in_chunks, pack, rows_of, slices, unpack


def read_ranks(content: str) -> dict[bytes, int]:
    """Token bytes and their ranks (= ids) from the lines ``base64 rank`` of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, content.splitlines())}


class Merges:
    """The merges that a table of ranks implies: any two tokens whose bytes together are a token."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        #: ``left << 20 | right`` to the rank (= id) of the merged token.
        self.pairs = {
            ranks[token[:k]] << 20 | ranks[token[k:]]: rank
            for token, rank in ranks.items() for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks
        }
        self.bytes = np.array([ranks[b"%c" % b] for b in range(256)])
        self.first = np.array([self.pairs.get(int(a) << 20 | int(b), -1) for a in self.bytes for b in self.bytes])


def replay_merges(words: Sequence[bytes], merges: Merges) -> list[bytes]:
    """Packed token ids of each word (none empty), with the merges applied to all ``words`` together.

    A merge can create a pair of lower rank than its own. The word it happened in then waits with
    its remaining pairs of the current rank until the lower one is done, so each word sees its
    merges in the same order as if it were alone.
    """
    if not words:
        return []
    flat = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
    ends = np.cumsum([len(w) for w in words])
    size, rank_of = len(flat), merges.pairs.get
    links = np.arange(1, size + 1)
    links[ends - 1] = -1
    following = links.tolist()
    links = np.arange(-1, size - 1)
    links[ends[:-1]] = -1
    preceding = links.tolist()
    symbols = merges.bytes[flat].tolist()

    # The inverted index: the positions of every pair that can merge, by rank.
    first = merges.first[flat[:-1] << 8 | flat[1:]]
    first[ends[:-1] - 1] = -1
    at = np.nonzero(first >= 0)[0]
    at = at[np.argsort(first[at], kind="stable")]
    waiting, begins = np.unique(first[at], return_index=True)
    places = at.tolist()
    borders = [*begins.tolist(), len(places)]
    waiting = waiting.tolist()  # sorted, which makes it a heap
    positions = {rank: places[a:b] for rank, a, b in zip(waiting, borders, borders[1:])}

    while waiting:
        rank = heappop(waiting)
        held = -1  # symbols before this offset wait for a lower rank
        for i in sorted(positions.pop(rank)):
            j = following[i]
            if j < 0 or rank_of(symbols[i] << 20 | symbols[j]) != rank:
                continue  # changed by an earlier merge
            if i < held:
                new = [(rank, i)]
            else:
                symbols[i], symbols[j] = rank, -1
                following[i] = after = following[j]
                before = preceding[i]
                new = []
                if after >= 0:
                    preceding[after] = i
                    if (found := rank_of(rank << 20 | symbols[after])) is not None:
                        new.append((found, i))
                if before >= 0 and (found := rank_of(symbols[before] << 20 | rank)) is not None:
                    new.append((found, before))
            for found, place in new:
                if found in positions:
                    positions[found].append(place)
                else:
                    positions[found] = [place]
                    heappush(waiting, found)
                if found <= rank:
                    held = max(held, int(ends[np.searchsorted(ends, i, side="right")]))
    ids = np.array(symbols)
    borders = [0, *(4 * np.cumsum(ids >= 0)[ends - 1]).tolist()]
    packed = ids[ids >= 0].astype("<u4").tobytes()
    return [packed[a:b] for a, b in zip(borders, borders[1:])]


#: Bytes of text in a chunk. One task holds them with their distinct words and ids, about ten times as much.
CHUNK_BYTES = 6_000_000
#: Words whose merges are replayed together, which bounds the memory of the inverted index.
REPLAYED_WORDS = 50_000


class Encoder:
    """Token ids of words and texts, packed four bytes each."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks, self.merges = ranks, Merges(ranks)

    def encode_words(self, matches: Sequence[str]) -> list[bytes]:
        """Packed ids of each match of the split pattern; one that is a token as a whole needs no merges."""
        words = [m.encode() for m in matches]
        whole = [self.ranks.get(w) for w in words]
        merged = iter(replay_merges([w for w, rank in zip(words, whole) if rank is None], self.merges))
        return [next(merged) if rank is None else rank.to_bytes(4, "little") for rank in whole]

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Packed ids of each text, for texts that fit in memory with all their words."""
        cut = [SPLIT.findall(t) for t in texts]
        matches = sorted({m for found in cut for m in found})
        known = dict(zip(matches, self.encode_words(matches)))
        return [b"".join(map(known.__getitem__, found)) for found in cut]


@lru_cache(maxsize=1)
def _encoder(ranks: str) -> Encoder:
    """Kept by the worker from task to task."""
    return Encoder(read_ranks(ranks))


@lru_cache(maxsize=1)
def _whole_tokens(ranks: str) -> dict[str, bytes]:
    """Packed id of every token that is valid text: as words of a text, these need no merges."""
    texts = ((token.decode(errors="replace"), token, rank) for token, rank in read_ranks(ranks).items())
    return {t: rank.to_bytes(4, "little") for t, token, rank in texts if t.encode() == token}


class Words:
    """The distinct words of some texts, and those of them that are no tokens.

    Texts are cut again when they are joined: all their words at once take many times their size.
    """

    def __init__(self, texts: Sequence[str], tokens: dict[str, bytes], buckets: int) -> None:
        self.texts = texts
        distinct, after_spaces = set(), set()
        for found, rest in map(pieces, texts):
            distinct.update(found)
            after_spaces.update(rest)
        self.after_spaces = after_spaces
        for piece in after_spaces:
            distinct.update(matches_after_space(piece))
        #: By bucket, which depends on the word alone; sorted, so that ids can come back without the words.
        self.unknown: dict[int, list[str]] = {}
        for word in sorted(distinct - tokens.keys()):
            self.unknown.setdefault(crc32(word.encode()) % buckets, []).append(word)

    def join(self, ids: dict[str, bytes]) -> list[bytes]:
        """The packed ids of every text from those of its words."""
        of_piece = {p: b"".join(map(ids.__getitem__, matches_after_space(p))) for p in self.after_spaces}
        return [b"".join([*map(ids.__getitem__, found), *map(of_piece.__getitem__, rest)]) for found, rest in map(pieces, self.texts)]


def _split(joined: str | bytes, lengths: Iterable[int]) -> list:
    """Cut ``joined`` into parts of the given ``lengths``."""
    ends = list(accumulate(lengths, initial=0))
    return [joined[a:b] for a, b in zip(ends, ends[1:])]


def encode_texts(docs: DataFrame, ranks: str, text: str = "text", out: str = "token_ids") -> DataFrame:
    """Add ``out`` (binary): the token ids of the whole ``text``, each a little-endian unsigned
    32-bit integer.

    ``ranks`` is the content of a rank file. NULL and empty texts have empty ids. Repeated rows are
    kept, other columns pass through, whatever their names, and an existing column ``out`` is
    replaced. No special tokens are produced; their strings in a text are ordinary text.
    """
    kept = [c for c in docs.columns if c != out]
    source = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)])
    body = f"c{kept.index(text)}"
    size = source.agg(F.sum(F.octet_length(body))).first()[0] or 0
    parts = max(1, math.ceil(size / CHUNK_BYTES))
    chunked = in_chunks(source, parts)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # a file of fixed size

    def ask(table: pa.Table) -> pa.Table:
        """The distinct words of a chunk that are no tokens, one row per bucket."""
        unknown = Words([t or "" for t in rows_of(table)[body].to_pylist()], _whole_tokens(shared.value), parts).unknown
        return pa.table({
            "chunk": pa.array([table["chunk"][0].as_py()] * len(unknown), pa.int32()),
            "bucket": pa.array(unknown.keys(), pa.int32()),
            "words": pa.array(map("".join, unknown.values()), pa.string()),
            "lengths": pa.array([pack(np.array([len(w) for w in words], np.uint32)) for words in unknown.values()], pa.binary()),
        })

    def merge(table: pa.Table) -> pa.Table:
        """The ids of a bucket's words, each merged once, for every chunk in the order of its words."""
        asked = [_split(words, unpack(n, np.uint32).tolist()) for words, n in zip(table["words"].to_pylist(), table["lengths"].to_pylist())]
        distinct = sorted(set().union(*asked))
        ids: dict[str, bytes] = {}
        for start in range(0, len(distinct), REPLAYED_WORDS):
            together = distinct[start : start + REPLAYED_WORDS]
            ids.update(zip(together, _encoder(shared.value).encode_words(together)))
        found = [[ids[w] for w in words] for words in asked]
        return pa.table({
            "chunk": table["chunk"], "bucket": table["bucket"],
            "ids": pa.array([pack(np.frombuffer(b"".join(x), np.uint32)) for x in found], pa.binary()),
            "lengths": pa.array([pack(np.array([len(i) for i in x], np.uint32)) for x in found], pa.binary()),
        })

    def put_together(table: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, rows = _whole_tokens(shared.value), rows_of(table)
        words = Words([t or "" for t in rows[body].to_pylist()], tokens, parts)
        known = dict(tokens)
        for bucket, ids, lengths in zip(*(answers[c].to_pylist() for c in ("bucket", "ids", "lengths"))):
            known.update(zip(words.unknown[bucket], _split(unpack(ids, np.uint32).tobytes(), unpack(lengths, np.uint32).tolist())))
        return rows.append_column("ids", pa.array(words.join(known), pa.binary()))

    asked = chunked.groupBy("chunk").applyInArrow(ask, "chunk int, bucket int, words string, lengths binary")
    merged = asked.groupBy("bucket").applyInArrow(merge, "chunk int, bucket int, ids binary, lengths binary")
    schema = source.withColumn("ids", F.lit(None).cast("binary")).schema
    return chunked.groupBy("chunk").cogroup(merged.groupBy("chunk")).applyInArrow(put_together, schema).toDF(*kept, out)


def decode_ids(encoded: DataFrame, ranks: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add ``out`` (binary): the bytes that the packed token ids in column ``ids`` stand for.

    NULL and empty ids give empty bytes; an id outside the vocabulary raises an error.
    """
    kept = [c for c in encoded.columns if c != out]
    source = encoded.select(*[F.col(f"`{c}`") for c in kept])
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    at = kept.index(ids)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_of = {rank: token for token, rank in read_ranks(shared.value).items()}.__getitem__
        for batch in chain.from_iterable(map(slices, batches)):
            texts = [b"".join(map(token_of, np.frombuffer(x or b"", "<u4").tolist())) for x in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*kept, out])

    return source.mapInArrow(run, source.withColumn(out, F.lit(None).cast("binary")).schema)
