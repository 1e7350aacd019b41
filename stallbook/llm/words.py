"""Vectorised word tokenization for batches of texts, using NumPy."""

import unicodedata
from collections.abc import Sequence

import numpy as np

from stallbook.llm.batches import lengths_to_offsets
from stallbook.llm.hashing import RollingHash

SEPARATOR, LETTER, DIGIT, SIGN = range(4)

# Kana and Han characters, which are written without spaces.
UNSPACED_SCRIPT_RANGES = (range(0x3040, 0x3100), range(0x3400, 0xA000))


def _character_class(character: str) -> int:
    category = unicodedata.category(character)
    if (
        category == "Sc"
        or character in "%°"
        or any(
            ord(character) in script_range for script_range in UNSPACED_SCRIPT_RANGES
        )
    ):
        return SIGN
    return LETTER if category[0] in "LM" else DIGIT if category[0] == "N" else SEPARATOR


_BMP_CHARS = [chr(code) for code in range(1 << 16)]
_CHAR_CLASSES = np.array(
    [_character_class(character) for character in _BMP_CHARS], np.uint8
)
_CASEFOLD_TABLE = np.array(
    [ord(character.casefold()[0]) for character in _BMP_CHARS], np.uint16
)


class Words:
    """A batch of texts tokenized into words: runs of letters, runs of digits, and single symbols.

    Texts are NFKC-normalised, and hashes are case-insensitive. Punctuation and characters outside
    the Basic Multilingual Plane act only as separators. The words of text ``i`` span
    ``offsets[i]`` to ``offsets[i + 1]``.
    """

    def __init__(self, texts: Sequence[str]):
        texts = [
            unicodedata.normalize("NFKC", text).replace("ß", "ss") for text in texts
        ]
        joined = " ".join(["", *texts, ""]).encode("utf-32-le")
        self._codes = np.frombuffer(joined, "<u4")
        self._folded = _CASEFOLD_TABLE.take(self._codes, mode="clip")
        self._rolling = RollingHash(self._folded)

        classes = _CHAR_CLASSES.take(self._codes, mode="clip")
        boundaries = (
            np.flatnonzero((classes[1:] != classes[:-1]) | (classes[1:] == SIGN)) + 1
        )
        start_indices = np.flatnonzero(classes[boundaries] != SEPARATOR)
        self.starts = boundaries[start_indices]
        self.ends = boundaries[start_indices + 1]
        self.classes = classes[self.starts]
        self.offsets = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return the hash of each word, or of its first ``prefix_length`` characters."""
        ends = (
            np.minimum(self.ends, self.starts + prefix_length)
            if prefix_length
            else self.ends
        )
        return self._rolling.spans(self.starts, ends)

    def capitalised(self) -> np.ndarray:
        """Return a mask of the words that start with an uppercase letter and then a lowercase one."""
        is_upper = self._codes != self._folded
        return (
            is_upper[self.starts]
            & ~is_upper[self.starts + 1]
            & (self.ends - self.starts > 1)
        )
