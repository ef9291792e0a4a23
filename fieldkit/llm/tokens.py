"""Token ids of many texts at once, with a cache of word pieces."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from string import punctuation

import numpy as np
from tokenizers import Tokenizer

# The byte-level alphabet writes visible Latin-1 characters as themselves and numbers the rest from 256.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
ALPHABET = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in set(VISIBLE))}
SPACE = chr(ALPHABET[32])
OTHER_SPACE = re.compile(r"[^\S \n]|\0")
ENTRIES = 1_000_000  # known words take about 170 bytes each
PIECE = re.compile(r"[ \n]*[^ \n]+|[ \n]+$")


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` in ``folder`` (default: environment variable TOKENIZER_DIR), as text for the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class Encoder:
    """Encodes texts as a byte-level BPE tokenizer does, and ends each with ``end``.

    Such a tokenizer never joins text across a word's start, so a word with the white space
    before it is encoded once and looked up from then on. At most ``entries`` are kept between
    batches. Texts with rare white space are encoded whole."""

    def __init__(self, definition: str, end: int, entries: int = ENTRIES) -> None:
        self.tokenizer, self.end, self.entries = Tokenizer.from_str(definition), end, entries
        self.model = self.tokenizer.model
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.spaces = ids("a b") != ids("a") + ids("b")  # white space has ids of its own
        self.lower = ids("A") == ids("a")
        self._clear()

    def _clear(self) -> None:
        self.ids, self.starts, encoder = array("I"), array("q", [0]), self

        class Known(dict):
            def __missing__(self, piece: str) -> int:
                self[piece] = at = encoder._add(encoder._encode(piece))
                return at

        self.known = Known()
        self._add([self.end])

    def _add(self, ids: list[int]) -> int:
        self.ids.extend(ids)
        self.starts.append(len(self.ids))
        return len(self.starts) - 2

    def _ids(self, at: int) -> array:
        return self.ids[self.starts[at]:self.starts[at + 1]]

    def _encode(self, piece: str) -> list[int]:
        stem = piece.rstrip(punctuation)
        plain = stem.isascii()
        if not stem[stem[:1] == " ":].isalpha() or not plain and max(stem) > "\xff":
            return self.tokenizer.encode(piece, add_special_tokens=False).ids
        if len(stem) < len(piece):  # the word is often known without its mark, and the mark from other words
            at = self.known.get(stem)
            return [*(self._encode(stem) if at is None else self._ids(at)), *self._ids(self.known[piece[len(stem):]])]
        word = stem.lower() if self.lower else stem
        word = word.replace(" ", SPACE) if plain else word.encode().decode("latin-1").translate(ALPHABET)
        return [t.id for t in self.model.tokenize(word)]

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the offset where each text's ids start; null counts as empty."""
        if len(self.known) > self.entries:
            self._clear()
        pieces, counts, known = array("q"), [], self.known
        for text in texts:
            before = len(pieces)
            if text:
                if not text.replace("\n", " ").isprintable() and OTHER_SPACE.search(text):  # rare white space is not printable
                    pieces.append(self._add(self.tokenizer.encode(text, add_special_tokens=False).ids))
                elif not self.spaces:
                    pieces.extend(map(known.__getitem__, text.replace("\n", " ").split(" ")))
                elif "  " in text or "\n\n" in text or " \n" in text or "\n " in text:
                    pieces.extend(map(known.__getitem__, PIECE.findall(text)))
                else:
                    pieces.extend(map(known.__getitem__, text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")))
            pieces.append(0)
            counts.append(len(pieces) - before)
        at, starts = np.frombuffer(pieces, np.int64), np.frombuffer(self.starts, np.int64)
        sizes = starts[at + 1] - starts[at]
        ends = np.cumsum(sizes)
        from_ = np.repeat(starts[at] - ends + sizes, sizes)
        ids = np.frombuffer(self.ids, np.uint32)[from_ + np.arange(len(from_))]
        return ids, np.concatenate([[0], ends[np.cumsum(counts) - 1]]) if counts else np.zeros(1, np.int64)


@lru_cache(maxsize=1)
def shared_encoder(definition: str, end: int, entries: int = ENTRIES) -> Encoder:
    """The encoder of this Python process, so that the tasks that it runs share the known words."""
    return Encoder(definition, end, entries)
