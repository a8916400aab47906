"""Splitting texts into the pre-tokens of a byte-level BPE, each distinct one being encoded once.

Most of a text is words with a single space or line feed between them.  There the split pattern always cuts
before the white space, so the text falls into independent chunks that can be looked up in a table; only
texts with longer runs of white space go through the pattern as a whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

import regex

#: The split pattern that the vocabulary's ranks were made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_LONG_SPACE = re.compile(r"\s\s|\x00|[^\S \n]|\s\Z")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def chunks(text: str) -> list[str]:
    """Parts of the text whose pre-tokens, one part after another, are those of the whole text."""
    if _LONG_SPACE.search(text):
        return [text]
    return text.replace(" ", "\x00 ").replace("\n", "\x00\n\x00").split("\x00")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files of byte-level BPE."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class ChunkTable:
    """Results by chunk, for the chunks that recur; it starts anew when it holds ``most`` entries.

    ``encode`` gets a list of new chunks and returns their results.
    """

    def __init__(self, encode: Callable[[list[str]], list], most: int = 500_000) -> None:
        self._encode, self._most, self._known = encode, most, {}

    def look_up(self, parts: list[str]) -> list:
        known = self._known
        try:
            return [known[p] for p in parts]
        except KeyError:
            pass
        new = [p for p in dict.fromkeys(parts) if p not in known]
        if len(known) + len(new) > self._most:
            known.clear()
            new = list(dict.fromkeys(parts))
        known.update(zip(new, self._encode(new)))
        return [known[p] for p in parts]


split_pre_tokens = regex.compile(PATTERN).findall
