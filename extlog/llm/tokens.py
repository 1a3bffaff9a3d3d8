"""Fast exact tokenization of whole texts with a ready tokenizer file.

Byte-pair tokenizers split a text at white space before merging, so a text's ids
are those of its words in order.  Each distinct word is encoded once per worker
and looked up from then on.
"""

from __future__ import annotations

import os
import re
import string
from functools import cache

import numpy as np

END_ID = 2
#: Distinct words kept by a worker before it starts over: about 400 bytes each, so 200 MB.
MOST_WORDS = 500_000

#: A word with the spaces and line ends before it; no token reaches over such a border.
_PIECE = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
#: Other white space can share a token with its neighbours: such texts are encoded in one piece.
_OTHER_SPACE = re.compile(r"[^\S \n]")


#: Runs of white space that share a token.
_RUNS = ("  ", "\n\n\n", " \n", "\n ")


def _pieces(text: str) -> list:
    """A text's pieces: a string stands for itself after a space or from a line end on, a tuple for itself alone."""
    if not text:
        return []
    if text[0] in " \n" or text[-1] in " \n" or any(run in text for run in _RUNS):
        return [(piece,) for piece in _PIECE.findall(text)]
    first, *rest = text.replace("\n", " \n").split(" ")
    return [(first,), *rest]


def _written(piece) -> str:
    """A piece as it stands in the text."""
    return piece[0] if isinstance(piece, tuple) else piece if piece[0] == "\n" else " " + piece


class _Table(dict):
    """Numbers for strings in order of first use, and the ids of those learned so far."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list = []
        self.flat = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def __missing__(self, piece) -> int:
        self[piece] = code = len(self)
        self.new.append(piece)
        return code

    def learn(self, ids: list[np.ndarray], sizes: np.ndarray) -> None:
        """Take the ids of all new strings, one after another."""
        self.flat = np.concatenate([self.flat, *ids])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        self.new = []

    def sizes(self, codes: np.ndarray) -> np.ndarray:
        return self.starts[codes + 1] - self.starts[codes]

    def ids(self, codes: np.ndarray) -> np.ndarray:
        """The ids of numbered strings, one after another."""
        sizes = self.sizes(codes)
        shift = np.repeat(self.starts[codes] - np.cumsum(sizes) + sizes, sizes)
        return self.flat[shift + np.arange(len(shift))]


class WordEncoder:
    """Encodes texts with one tokenizer file, remembering every word's ids."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.words, self.stems = _Table(), _Table()

    def _is_special(self, text: str) -> bool:
        return any(s in text for s in self.special)

    def _cut(self, word: str) -> tuple[str, str]:
        """A word and the punctuation after it: no token reaches from a letter into punctuation."""
        stem = word.rstrip(string.punctuation)
        return (stem, word[len(stem) :]) if stem[-1:].isalpha() and not self._is_special(word) else (word, "")

    def _learn(self) -> None:
        if not self.words.new:
            return
        number = self.stems.__getitem__
        parts = np.fromiter((number(part) for word in self.words.new for part in self._cut(_written(word))), np.int64)
        ids, sizes = [], []
        for at in range(0, len(self.stems.new), 20_000):
            some = self.stems.new[at : at + 20_000]
            found = self.tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(found.ids, np.uint32))
            sizes.append(np.bincount(np.array(found.word_ids, np.int64), minlength=len(some)))
        if ids:
            self.stems.learn(ids, np.concatenate(sizes))
        self.words.learn([self.stems.ids(parts)], self.stems.sizes(parts).reshape(-1, 2).sum(axis=1))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text, without an end id; null texts have none.

        A special token's string in a text gives that token's id, as in plain encoding.
        """
        if len(self.words) > MOST_WORDS:
            self._forget()
        number = self.words.__getitem__
        words = [
            np.fromiter(map(number, [(t,)] if _OTHER_SPACE.search(t) or self._is_special(t) else _pieces(t)), np.int64)
            for t in (t or "" for t in texts)
        ]
        self._learn()
        return [self.words.ids(w) for w in words]


@cache
def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file."""
    return WordEncoder(path)


def with_end(ids: np.ndarray) -> np.ndarray:
    """A document's ids followed by the end id."""
    return np.append(ids, np.uint32(END_ID)).astype("<u4")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, which defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
