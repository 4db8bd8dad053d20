"""What byte-level BPE tokenizers share: cutting a text into the strings that are merged one by one.

The split pattern keeps a space with the word after it, so most matches lie between two spaces.
``pieces`` therefore cuts a text at single spaces, which is far cheaper than running the pattern
over the whole text, and callers keep what they computed for a piece: words repeat a lot.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import Any

import regex

#: The split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(PATTERN)
#: A space inside or at the end of a longer run of white space: there a match can cross the space.
_CROSSING = re.compile(r" (?<=\s )(?:\s|\Z)")


def pieces(text: str) -> tuple[list[str], list[str]]:
    """Cut ``text`` into (matches of the split pattern, pieces that each follow one space).

    The matches of the text are the first list and then, for each piece, the matches in a space
    plus that piece. The second list is empty where the text has spaces that a match can cross.
    """
    if _CROSSING.search(text):
        return SPLIT.findall(text), []
    first, *rest = text.split(" ")
    return SPLIT.findall(first), rest


def matches_after_space(piece: str) -> list[str]:
    """The matches of the split pattern in a space plus ``piece``."""
    word = " " + piece
    return [word] if piece.isascii() and (piece.isalpha() or piece.isdigit()) else SPLIT.findall(word)


class Remembered(dict):
    """Values by string, computed on demand and kept for later texts.

    Long strings are not kept, and a full table is emptied, so the memory it takes is bounded
    however many texts a worker sees.
    """

    def __init__(self, compute: Callable[[str], Any], most: int = 1_000_000, longest: int = 48) -> None:
        super().__init__()
        self.compute, self.most, self.longest = compute, most, longest

    def __missing__(self, key: str) -> Any:
        value = self.compute(key)
        if len(key) <= self.longest:
            if len(self) >= self.most:
                self.clear()
            self[key] = value
        return value
