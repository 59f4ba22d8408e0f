"""Tokenize text into hashed words, ignoring case, punctuation and whitespace."""

import sys
from typing import NamedTuple

import numpy as np
import regex

from thermotide.llm.hashing import RollingHash

_UNSEEN, _SEPARATOR, _LETTER, _WORD_BY_ITSELF = range(4)
_CHARACTER_BATCH_SIZE = 1 << 18
_NON_WORD_CHARACTER = regex.compile(r"[^\p{L}\p{M}\p{N}]")
# Scripts written without spaces between words.
_UNSPACED_SCRIPT = regex.compile(
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


class Words(NamedTuple):
    """The 64-bit hashes and code point offsets of the words in a text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class WordSplitter:
    """Split text into runs of letters, marks and digits, or characters for unspaced scripts."""

    def __init__(self):
        self._kinds = np.zeros(sys.maxunicode + 1, np.uint8)
        self._folded = np.zeros(sys.maxunicode + 1, np.uint32)

    def __call__(self, text: str) -> Words:
        # Split long text into batches at word boundaries to limit intermediate array sizes.
        batches, start = [], 0
        while separator := _NON_WORD_CHARACTER.search(
            text, start + _CHARACTER_BATCH_SIZE
        ):
            batches.append(self._words(text[start : separator.start()], start))
            start = separator.start()
        batches.append(self._words(text[start:], start))
        return Words(*map(np.concatenate, zip(*batches)))

    def _words(self, text: str, offset: int) -> Words:
        code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        kinds = self._kinds.take(code_points)
        if not kinds.all():
            for code_point in np.unique(code_points[kinds == _UNSEEN]):
                self._classify(code_point)
            kinds = self._kinds.take(code_points)
        bounds = np.flatnonzero(
            (kinds[1:] != kinds[:-1]) | (kinds[1:] == _WORD_BY_ITSELF)
        )
        starts = bounds[kinds[bounds + 1] != _SEPARATOR]
        ends = bounds[kinds[bounds] != _SEPARATOR]
        hashes = RollingHash(self._folded.take(code_points[1:])).between(starts, ends)
        return Words(hashes, starts + offset, ends + offset)

    def _classify(self, code_point: int) -> None:
        character = chr(code_point)
        self._folded[code_point] = ord(character.upper().lower()[0])
        if _NON_WORD_CHARACTER.match(character):
            self._kinds[code_point] = _SEPARATOR
        else:
            self._kinds[code_point] = (
                _WORD_BY_ITSELF if _UNSPACED_SCRIPT.match(character) else _LETTER
            )
