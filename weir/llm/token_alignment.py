"""Alignment of the tokens that two tokenizers make of the same texts.

Where a token of each tokenizer ends at the same byte and both next tokens begin with a space, a text
is cut into windows, mostly of one word. Within a window, the ends that both tokenizers share cut the
tokens into groups; tokens in one group are linked.

Neither tokenizer lets a token cross a single space before a word, so words are encoded alike in every
text: each worker encodes the new words of some texts together and remembers their windows. Texts in
which a token may cross a space are encoded as a whole.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weir.llm.bpe_codec import Encoder
from weir.llm.byte_bpe import PATTERN
from weir.llm.token_counts import byte_symbols
from weir.session import fresh_dir

#: Tokens of the words that a worker remembers at most before it forgets those not met for as long.
MOST_REMEMBERED = 1_200_000
#: Tokens of the largest group whose links are listed one by one.
LONGEST_GROUP = 32
#: A space that does not stand before a word: there a token can cross it.
CROSSED = re.compile(r" (?:\s|\Z)")
#: Linked pairs in a block of rows that is later given its counts as a whole.
BLOCK_PAIRS = 1_000_000
#: Texts with so much white space at once take the slower encoder: the fast one overflows its stack on them.
LONG_WHITE = re.compile(r"(?<!\s)\s{500000}")


class ByteBpe:
    """The first tokenizer: byte-level BPE from a JSON tokenizer file, without special tokens."""

    def __init__(self, content: str) -> None:
        byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        model = json.loads(content)
        special = {t["id"] for t in model.get("added_tokens", [])}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in model["model"]["vocab"].items() if i not in special}
        self.ranks, self.encoding = ranks, tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token

    def encode(self, text: str) -> list[int]:
        if LONG_WHITE.search(text):
            return np.frombuffer(Encoder(self.ranks).encode([text])[0], "<u4").tolist()
        return self.encoding.encode_ordinary(text)


class Pieces:
    """The second tokenizer: a SentencePiece model, which puts a space before the text by itself."""

    def __init__(self, model: bytes) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        self.bytes = [bytes([int(n[3:5], 16)]) if self.processor.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        #: Whether no piece goes on after a word's end, so that words are encoded alike in every text.
        self.by_words = not any("▁" in n.lstrip("▁") for n in names)

    def encode(self, text: str) -> list[int]:
        return self.processor.encode(text)


#: What a window adds to its text: the numbers of tokens of both sides and of groups; the groups, written
#: ``a1,a2|b1;a3|b2``; the linked ids (``a << 32 | b``), as often as they are linked; and those of large
#: groups, each with how often it is linked. Plain tuples, as a worker holds very many.
AlignedWindow = tuple[int, int, int, str, tuple[int, ...], tuple[tuple[int, int], ...]]


class Aligner:
    """Aligns texts; one lives in each Python worker."""

    def __init__(self, first: str, second: bytes) -> None:
        self.first, self.second = ByteBpe(first), Pieces(second)
        self.sizes = [np.array([len(b) for b in t.bytes]) for t in (self.first, self.second)]
        self.spaced = [np.array([b.startswith(b" ") for b in t.bytes]) for t in (self.first, self.second)]
        #: Every id as text, with each mark that can follow it.
        self.names = np.array([[f"{i}{mark}" for i in range(max(map(len, self.sizes)))] for mark in ",|;\n"], object)
        #: Windows of words; None where a tokenizer does not keep the bytes.
        self.words: dict[str, AlignedWindow | None] = {}
        self.earlier = self.words
        self.held = 0

    def align(self, texts: list[str | None]) -> Iterator[list[AlignedWindow] | None]:
        """Windows of each text; None where it is empty or either tokenizer does not keep its bytes."""
        if self.held > MOST_REMEMBERED:  # bounds the memory of a worker
            self.earlier, self.words, self.held = self.words, {}, 0
        cut = [t.split(" ") if t and self.second.by_words and not CROSSED.search(f" {t}") else None for t in texts]
        new = set(chain.from_iterable(filter(None, cut))) - self.words.keys()
        met = new & self.earlier.keys()
        self._keep({word: self.earlier[word] for word in met})
        self._learn(sorted(new - met))
        for text, words in zip(texts, cut):
            windows = [*map(self.words.__getitem__, words)] if words else [None]
            yield windows if all(windows) else self._align_whole(text) if text else None

    def _keep(self, found: dict[str, AlignedWindow | None]) -> None:
        self.words.update(found)
        self.held += sum([w[0] + w[1] if w else 1 for w in found.values()])

    def _learn(self, words: list[str]) -> None:
        """Align new words as one text; where that fails, halves of them, down to the words it fails for."""
        if not words:
            return
        windows = self._align_whole(" ".join(words))
        if windows and len(windows) == len(words):
            self._keep(dict(zip(words, windows)))
        elif len(words) == 1:
            self._keep({words[0]: None})
        else:
            self._learn(words[: len(words) // 2])
            self._learn(words[len(words) // 2 :])

    def _align_whole(self, text: str) -> list[AlignedWindow] | None:
        """Windows of a text that is encoded as a whole."""
        whole = (" " + text).encode()
        sides = self.first.encode(" " + text), self.second.encode(text)
        if any(b"".join(map(t.bytes.__getitem__, ids)) != whole for t, ids in zip((self.first, self.second), sides)):
            return None
        a, b = (np.array(ids, np.int64) for ids in sides)
        # A group ends wherever a token of each side ends at the same byte.
        _, last_a, last_b = np.intersect1d(np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b]), assume_unique=True, return_indices=True)
        n_a, n_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        closes = np.append(self.spaced[0][a[last_a[:-1] + 1]] & self.spaced[1][b[last_b[:-1] + 1]], True)

        written = np.empty(len(a) + len(b), object)
        marks_a, marks_b = np.zeros(len(a), int), np.zeros(len(b), int)
        marks_a[last_a], marks_b[last_b] = 1, np.where(closes, 3, 2)
        written[np.arange(len(a)) + np.repeat(last_b + 1 - n_b, n_a)] = self.names[marks_a, a]
        written[np.arange(len(b)) + np.repeat(last_a + 1, n_b)] = self.names[marks_b, b]
        groups = "".join(written.tolist()).split("\n")

        large = n_a + n_b > LONGEST_GROUP
        n_links = np.where(large, 0, n_a * n_b)
        group = np.repeat(np.arange(len(n_links)), n_links)
        left, right = np.divmod(np.arange(len(group)) - (np.cumsum(n_links) - n_links)[group], n_b[group])
        links = (a[(last_a + 1 - n_a)[group] + left] << 32 | b[(last_b + 1 - n_b)[group] + right]).tolist()

        ends = np.nonzero(closes)[0]
        more: dict[int, list[tuple[int, int]]] = {}
        for g in np.nonzero(large)[0].tolist():
            one_side, other = (Counter(ids[last[g] + 1 - n[g] : last[g] + 1].tolist()) for ids, last, n in ((a, last_a, n_a), (b, last_b, n_b)))
            more.setdefault(int(np.searchsorted(ends, g)), []).extend((one << 32 | two, n * m) for one, n in one_side.items() for two, m in other.items())
        sizes = [np.diff(x, prepend=0).tolist() for x in (last_a[ends] + 1, last_b[ends] + 1, ends + 1)]
        borders = [0, *np.cumsum(n_links)[ends].tolist()]
        return [
            (in_a, in_b, size, text, tuple(links[i:k]), tuple(more[at]) if at in more else ())
            for at, (in_a, in_b, size, text, i, k) in enumerate(zip(*sizes, groups, borders, borders[1:]))
        ]


@lru_cache(maxsize=1)
def _aligner(first: str, second: bytes) -> Aligner:
    """Kept by the worker from task to task, with the windows it has seen."""
    return Aligner(first, second)


ADDED = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, `groups` string, pairs array<bigint>, times array<bigint>, block bigint"


def align_tokens(docs: DataFrame, first: str, second: bytes, text: str = "text") -> DataFrame:
    """Add the alignment of two tokenizers over the whole ``text`` of each row.

    ``first`` is the content of a byte-level BPE file (JSON), which encodes a space and the text, and
    ``second`` that of a SentencePiece model, which adds the space itself. Added columns: the numbers
    of tokens ``n_a`` and ``n_b``, of groups ``n_groups`` and of links ``n_links`` (every token of a
    group with every one of the other side); ``groups``, written ``a1,a2|b1;a3|b2,b3``; the distinct
    linked ids ``pairs`` (``a << 32 | b``) and how many ``times`` each is linked; and ``block``, which
    numbers runs of rows for ``count_links``.

    NULL and empty texts, and texts that a tokenizer does not keep byte for byte, have no tokens: zeros,
    an empty text and empty arrays. Strings of special tokens are ordinary text. Repeated rows are
    aligned one by one; other columns pass through, and existing ones with the names above are replaced.
    """
    added = [f.split()[0].strip("`") for f in ADDED.split(", ")]
    kept = [c for c in docs.columns if c not in added or c == text]
    source = docs.select(*[F.col(f"`{c}`") for c in kept])
    shared = docs.sparkSession.sparkContext.broadcast((first, second))  # two files of fixed size
    at = kept.index(text)
    schema = docs.sparkSession.createDataFrame([], ADDED).schema
    passed = [i for i, c in enumerate(kept) if c not in added]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        block = TaskContext.get().partitionId() << 32
        in_block = 0
        for batch in batches:
            for start in range(0, batch.num_rows, 256):  # keeps the texts of groups in memory few
                part = batch.slice(start, 256)
                rows = []
                for windows in aligner.align(part.column(at).to_pylist()):
                    if windows is None:
                        rows.append((0, 0, 0, 0, "", [], [], block))
                        continue
                    n_a, n_b, sizes, groups, linked, more = zip(*windows)
                    links = Counter(chain.from_iterable(linked))
                    for pair, times in chain.from_iterable(more):
                        links[pair] += times
                    rows.append((sum(n_a), sum(n_b), sum(sizes), links.total(), ";".join(groups), list(links), list(links.values()), block))
                    in_block += len(links)
                    if in_block >= BLOCK_PAIRS:
                        block, in_block = block + 1, 0
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), ARROW_TYPES)]
                yield pa.RecordBatch.from_arrays([*[part.column(i) for i in passed], *columns], [*[kept[i] for i in passed], *added])

    out = source.select(*[F.col(f"`{kept[i]}`") for i in passed]).schema
    for field in schema:
        out = out.add(field)
    return source.mapInArrow(run, out)


ARROW_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64()]


def count_links(aligned: DataFrame) -> DataFrame:
    """Say how common the links of each row are among all rows of ``aligned``, a result of ``align_tokens``.

    The count of a pair of ids is the number of rows that hold it linked. ``n_best`` counts the links
    whose pair has the highest count of all pairs with its first id, ties included, and ``count_sum``
    adds up the counts over the links. Both are 0 for rows without links, and replace ``pairs``,
    ``times`` and ``block``. Repeated rows count each.

    Blocks of rows first sum up their own pairs. Only these sums, one for each pair and block, are
    added up over the corpus, and each block gets its counts back: a pair that nearly every row holds
    is one row for a block, and no table of all pairs has to fit anywhere.
    """
    spark = aligned.sparkSession
    path = fresh_dir(spark, "token-links")
    aligned.write.option("compression", "zstd").parquet(path)
    stored = spark.read.schema(aligned.schema).parquet(path)
    held = stored.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count(F.lit(1)).alias("n"))
    totals = held.groupBy("pair").agg(F.sum("n").alias("count"))
    # A first id has at most as many pairs as the second vocabulary has ids.
    top = F.max("count").over(Window.partitionBy(F.shiftright("pair", 32)))
    ranked = totals.select("pair", "count", (F.col("count") == top).alias("best"))
    answers = held.select("block", "pair").join(ranked, "pair")
    kept = [c for c in aligned.columns if c not in ("pairs", "times", "block", "n_best", "count_sum")]

    def look_up(rows: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("pair")
        pairs = rows["pairs"].combine_chunks()
        sizes = pairs.value_lengths().to_numpy()
        at = np.searchsorted(counts["pair"].to_numpy(), pairs.flatten().to_numpy())
        times = rows["times"].combine_chunks().flatten().to_numpy()
        ends = np.cumsum(sizes)
        columns = []
        for value in ("best", "count"):
            per_link = times * counts[value].cast(pa.int64()).to_numpy()[at]
            sums = np.concatenate([[0], np.cumsum(per_link)])
            columns.append(pa.array(sums[ends] - sums[ends - sizes], pa.int64()))
        return pa.table([*[rows[c] for c in kept], *columns], names=[*kept, "n_best", "count_sum"])

    schema = stored.select(*[F.col(f"`{c}`") for c in kept], F.lit(0).cast("bigint").alias("n_best"), F.lit(0).cast("bigint").alias("count_sum")).schema
    stored = stored.toDF(*stored.columns)  # names of its own: both sides come from one table
    return stored.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(look_up, schema)
