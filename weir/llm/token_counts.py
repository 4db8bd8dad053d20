"""Token counts of texts under a byte-level BPE vocabulary, without producing token ids.

Each match of the split pattern is a linked list of symbols. A heap holds the adjacent pairs that
the vocabulary can merge; the pair of lowest rank (leftmost first) is popped and merged until none
is left. The number of tokens is the number of initial symbols minus the number of merges.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weir.llm.byte_bpe import SPLIT, Remembered, pieces


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable bytes stand for themselves; the others take the characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Vocabulary:
    """Merges and special tokens of a tokenizer file (JSON, byte-level BPE).

    Symbols are numbered. ``merges`` leads from a pair (``left << 20 | right``) to its rank, and
    ``merged`` from a rank to the symbol that the pair becomes.
    """

    def __init__(self, content: str) -> None:
        spec = json.loads(content)
        ids = spec["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.merges = {ids[left] << 20 | ids[right]: rank for rank, (left, right) in enumerate(pairs)}
        self.merged = [ids[left + right] for left, right in pairs]
        self.bytes = [ids[symbol] for symbol in byte_symbols()]
        self.special = [t["content"] for t in spec.get("added_tokens", [])]


def merged_length(symbols: list[int], vocabulary: Vocabulary) -> int:
    """Number of symbols left once no adjacent pair of ``symbols`` (changed in place) can merge."""
    size = count = len(symbols)
    rank_of, merged = vocabulary.merges.get, vocabulary.merged
    # Heap entries are ``rank << 32 | position``, so equal ranks come from left to right.
    heap = [rank << 32 | i for i in range(size - 1) if (rank := rank_of(symbols[i] << 20 | symbols[i + 1])) is not None]
    if not heap:
        return count
    heapify(heap)
    following, preceding = list(range(1, size + 1)), list(range(-1, size - 1))
    symbols.append(-1)  # stands behind the last symbol and merges with nothing
    while heap:
        entry = heappop(heap)
        rank, i = entry >> 32, entry & 0xFFFFFFFF
        j = following[i]
        # An earlier merge may have consumed this symbol (now -1) or changed the pair.
        if rank_of(symbols[i] << 20 | symbols[j]) != rank:
            continue
        symbols[i] = symbol = merged[rank]
        symbols[j] = -1
        count -= 1
        following[i] = after = following[j]
        if after < size:
            preceding[after] = i
            if (new := rank_of(symbol << 20 | symbols[after])) is not None:
                heappush(heap, new << 32 | i)
        before = preceding[i]
        if before >= 0 and (new := rank_of(symbols[before] << 20 | symbol)) is not None:
            heappush(heap, new << 32 | before)
    return count


class TokenCounter:
    """Counts the tokens of texts; one lives in each Python worker."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary, self.special = vocabulary, vocabulary.special
        self.of_match = Remembered(self._match)
        self.of_piece = Remembered(lambda piece: sum(map(self.of_match.__getitem__, SPLIT.findall(" " + piece))))

    def _match(self, match: str) -> int:
        return merged_length([*map(self.vocabulary.bytes.__getitem__, match.encode())], self.vocabulary)

    def count(self, text: str) -> int:
        """Tokens of ``text``; a special token written out in it counts as that one token."""
        parts, total = [text], 0
        for token in self.special:
            parts = [x for part in parts for x in self._cut(part, token)]
        total = sum(part is None for part in parts)
        for part in filter(None, parts):
            matches, rest = pieces(part)
            total += sum(map(self.of_match.__getitem__, matches)) + sum(map(self.of_piece.__getitem__, rest))
        return total

    @staticmethod
    def _cut(part: str | None, token: str) -> Iterator[str | None]:
        """``part`` without the special token; None stands where it was."""
        if part is None or token not in part:
            yield part
            return
        first, *rest = part.split(token)
        yield first
        for x in rest:
            yield None
            yield x


@lru_cache(maxsize=1)
def _counter(vocabulary: str) -> TokenCounter:
    """Kept by the worker from task to task, with the words it has seen."""
    return TokenCounter(Vocabulary(vocabulary))


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """Add ``out`` (long): the number of tokens of the whole ``text`` of each row.

    ``vocabulary`` is the content of a tokenizer file. NULL and empty texts have 0 tokens. Repeated
    rows are counted one by one, other columns pass through, and an existing column named ``out``
    is replaced. No begin or end tokens are counted.
    """
    kept = [c for c in docs.columns if c != out]
    source = docs.select(*[F.col(f"`{c}`") for c in kept])
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # a file of fixed size, whatever the texts
    at = kept.index(text)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in batches:
            counts = [counter.count(x) if x else 0 for x in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())], [*kept, out])

    return source.mapInArrow(run, source.withColumn(out, F.lit(None).cast("bigint")).schema)
