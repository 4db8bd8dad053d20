"""Secrets in texts: assigned passwords and keys, access keys, long hexadecimal strings, and random-looking strings.

Random strings are found by their entropy. A window slides over every long run of characters of one
class; the counts of the characters in it are updated with each step, so a run is read once however
long it is. Strings that only look random (words and numbers joined by signs, alphabets in order,
examples) are on an allow-list.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds of findings, in the order in which those with one start are listed.
KINDS = ("assign", "access", "hex", "entropy")
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
SHORTEST_VALUE = 6
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

#: Characters in a window.
WINDOW = 20
#: Character classes: runs of at least a window of them, and the bits per character from which a window looks random.
CLASSES = (
    (re.compile(r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{%d,}" % WINDOW), 3.0),
    (re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}" % WINDOW), 3.7),
)
#: Strings that are no secrets although their characters vary: words and numbers joined by signs,
#: identifiers in five groups of hexadecimal digits, and strings with a sequence or word of examples.
ALLOWED = (
    r"(?:[A-Za-z]+|[0-9]+|[+/_=-])(?:[+/_=-]+(?:[A-Za-z]+|[0-9]+|\Z))*",
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    r"(?i:.*(?:example|placeholder|abcdefgh|01234567|12345678).*)",
)

#: What a character that occurs n times in a window takes from its entropy, in whole units, so that
#: adding and removing characters leaves no rounding behind.
UNIT = 1 << 32
TAKES = [0, *(round(n * math.log2(n) * UNIT) for n in range(1, WINDOW + 1))]


def random_stretches(run: str, least: float) -> Iterator[tuple[int, int]]:
    """Start and end of each stretch of ``run`` whose windows have an entropy of ``least`` bits or more."""
    most = (math.log2(WINDOW) - least) * WINDOW * UNIT
    counts = Counter(run[:WINDOW])
    taken = sum(TAKES[n] for n in counts.values())
    begin = None
    for start in range(len(run) - WINDOW + 1):
        if start:
            old, new = run[start - 1], run[start + WINDOW - 1]
            if old != new:
                n, m = counts[old], counts[new]
                taken += TAKES[n - 1] - TAKES[n] + TAKES[m + 1] - TAKES[m]
                counts[old], counts[new] = n - 1, m + 1
        if taken <= most:
            begin = start if begin is None else begin
            end = start + WINDOW
        elif begin is not None and start >= end:
            yield begin, end
            begin = None
    if begin is not None:
        yield begin, end


def secrets_of(text: str, allowed: Sequence[re.Pattern]) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of the secrets of a text, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= SHORTEST_VALUE]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = sorted((start, end) for start, _, end in found)
    random = set()
    for runs, least in CLASSES:
        for run in runs.finditer(text):
            if not any(p.fullmatch(run[0]) for p in allowed):
                random.update((run.start() + a, run.start() + b) for a, b in random_stretches(run[0], least))
    return sorted(found + [(start, 3, end) for start, end in uncovered(random, known)])


def uncovered(spans: set[tuple[int, int]], known: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The ``spans`` that lie in no other of them and in no ``known`` span."""
    reach = -1
    # By start, longest first, known ones before others: a span lies in an earlier one if that ends as late.
    for start, end, new in sorted([(a, -b, 0) for a, b in known] + [(a, -b, 1) for a, b in spans]):
        if new and -end > reach:
            yield start, -end
        reach = max(reach, -end)


def find_secrets(text: Column, allowed: Sequence[str] = ALLOWED) -> Column:
    """The secrets of a text, as an array of ``(kind, start, end)`` by start and kind.

    Positions count code points from 0, ``end`` is exclusive. Kinds, each without overlaps:
    ``assign`` (a name such as ``password``, ``:`` or ``=``, and a value of 6 characters or more),
    ``access`` (``AKIA`` and 16 or more capitals and digits), ``hex`` (24 or more of 0-9 and a-f), and
    ``entropy``: further stretches of random-looking characters, unless the string they stand in
    matches one of the patterns ``allowed`` as a whole. NULL and empty texts have none.
    """
    patterns = [re.compile(p) for p in allowed]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def scan(texts: pa.Array) -> pa.Array:
        found = ([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in secrets_of(x.as_py() or "", patterns)] for x in texts)
        return pa.array(found, kind)

    return scan(text)
