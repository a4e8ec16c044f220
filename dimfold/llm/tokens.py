"""Tokenizing whole texts with a public tokenizer file, one word at a time.

Natural text repeats its words, so the ids of each word are remembered and a
text costs a split, look-ups and a join. The result equals encoding the text
in one call.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
from tokenizers import Tokenizer

#: White space other than the space and the line feed.
_RARE_SPACE = "\t\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0     　" + "".join(
    map(chr, range(0x2000, 0x200B))
)


def _touching(text: str) -> bool:
    """Whether white space may stand beside a space; a tokenizer can join both in one token."""
    if "  " in text or "\n " in text or " \n" in text or text[0] in " \n" or text[-1] in " \n":
        return True
    return any(c in text for c in (_RARE_SPACE[:8] if text.isascii() else _RARE_SPACE))


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: printable
    Latin-1 bytes stand for themselves, the rest follow from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(rest)}


class _Words(dict):
    """Ids of words, found when a word is first asked for."""

    def __init__(self, find: Callable[[str], bytes]):
        self.find = find

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.find(word)
        return ids


class WordMemo:
    """Encodes texts to little-endian unsigned 32-bit ids, remembering words.

    Splitting at single spaces is exact for byte-level tokenizers, which never
    join text across a space that follows a visible character; texts with
    other white space beside a space are encoded in one call. The memory starts
    anew before a text whose words could take it over ``size``. ``text`` is the
    tokenizer file.
    """

    def __init__(self, text: str, size: int):
        self.tokenizer = Tokenizer.from_str(text)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.size = size
        self.words = _Words(self._word)
        self.inner = _Words(lambda piece: self._piece(piece, ""))
        spec = json.loads(text)
        self.lower = spec["normalizer"] is not None
        self.lead = "" if self.lower else "Ġ"
        self.letters = _byte_letters()
        # letters, digits, line feeds and ASCII punctuation; an apostrophe can belong to the letters after it
        self.pieces = re.compile(r"[^\W\d_]+|\n|[!-&(-/:-@\[-`{-~]+|" + ("[0-9]" if self.lower else "[0-9]+"))

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _piece(self, piece: str, lead: str) -> bytes:
        """Ids of what the model sees as one piece."""
        if self.lower:
            piece = piece.lower()
        if not piece.isascii() or piece == "\n":
            piece = piece.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.model.tokenize(lead + piece)]).tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of a word after a space."""
        if self.lower and not (word.isascii() or is_normalized("NFC", word) and "İ" not in word and "Σ" not in word):
            return self._whole(" " + word)
        if word.isalpha():
            return self._piece(word, self.lead)
        pieces = self.pieces.findall(word)
        # what is left out, and numbers and marks among the letters, follow rules of their own
        if sum(map(len, pieces)) < len(word) or "\n\n" in word or not all(p.isascii() or p.isalpha() for p in pieces):
            return self._whole(" " + word)
        first, *rest = pieces
        if self.lower:
            rest = [p for p in rest if p != "\n"]
        return (self.words.get(first) or self._piece(first, self.lead)) + b"".join(map(self.inner.__getitem__, rest))

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text as bytes; NULL counts as empty."""
        out = []
        for text in texts:
            if not text:
                out.append(b"")
            elif _touching(text):
                out.append(self._whole(text))
            else:
                first, *rest = text.split(" ")
                if len(self.words) + len(self.inner) + len(rest) > self.size:
                    self.words.clear()
                    self.inner.clear()
                out.append(self._whole(first) + b"".join(map(self.words.__getitem__, rest)))
        return out


@lru_cache(maxsize=2)
def word_memo(path: str, size: int = 1_200_000) -> WordMemo:
    """One memory for each tokenizer file and Python worker. A million words take some 170 MB."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    with open(path, encoding="utf-8") as f:
        return WordMemo(f.read(), size)
