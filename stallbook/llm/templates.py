"""Text templates: literal words plus typed placeholders that mask names, numbers and units."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stallbook.llm.batches import lengths_to_offsets
from stallbook.llm.hashing import RollingHash
from stallbook.llm.words import DIGIT, Words

LITERAL, NAME, NUMBER, UNIT = range(4)

# Token types replaced by placeholders in each mode. Names are detected only by capitalisation, so
# the first two modes also match copies whose case was changed.
MASKING_MODES = ((), (NUMBER, UNIT), (NAME, NUMBER, UNIT))

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half
"""

# Units of length, mass, volume, time, speed, temperature, percentage and currency.
UNIT_WORDS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer
    kilometers kilometre kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups pint pints quart quarts gallon gallons
    second seconds minute minutes h hour hours day days week weeks month months year years
    mph kph knots
    ° degree degrees celsius fahrenheit kelvin
    % percent
    $ € £ ¥ cent cents dollar dollars euro euros yen
"""

_NUMBER_HASHES, _UNIT_HASHES = (
    Words([word_list]).hashes() for word_list in (NUMBER_WORDS, UNIT_WORDS)
)
_KEYWORD_PREFILTER = np.zeros(1 << 16, bool)
_KEYWORD_PREFILTER[np.append(_NUMBER_HASHES, _UNIT_HASHES).astype(np.uint16)] = True


class Template(NamedTuple):
    """A batch of texts tokenized under one masking mode, whose index is ``reading``.

    Text ``i`` spans tokens ``offsets[i]`` to ``offsets[i + 1]``.
    """

    reading: int
    rolling: RollingHash
    is_slot: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def slots(self, starts: np.ndarray, width: int) -> pa.Array:
        """Return the hashes of the masked values in each window."""
        positions = starts[:, None] + np.arange(width)
        slot_mask = self.is_slot[positions]
        offsets = lengths_to_offsets(slot_mask.sum(axis=1)).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, self.values[positions[slot_mask]].view(np.int64)
        )

    def texts_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each token position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1


def build_templates(texts: Sequence[str]) -> Iterator[Template]:
    """Yield a template of the texts for each of the ``MASKING_MODES``.

    Placeholders of the same type that are at most one character apart are merged, as in
    ``1,000.50``, ``km/h`` or a first and last name.
    """
    words = Words(texts)
    hashes = words.hashes()
    token_types = np.where(words.capitalised(), NAME, LITERAL).astype(np.uint8)
    token_types[words.classes == DIGIT] = NUMBER
    candidates = np.flatnonzero(_KEYWORD_PREFILTER[hashes.astype(np.uint16)])
    token_types[candidates[np.isin(hashes[candidates], _NUMBER_HASHES)]] = NUMBER
    token_types[candidates[np.isin(hashes[candidates], _UNIT_HASHES)]] = UNIT

    is_continuation = np.zeros(len(token_types) + 1, bool)
    is_continuation[1:-1] = (token_types[1:] == token_types[:-1]) & (
        words.starts[1:] - words.ends[:-1] <= 1
    )
    is_continuation[words.offsets] = False
    for mode, masked_types in enumerate(MASKING_MODES):
        is_slot = np.isin(np.arange(UNIT + 1), masked_types)[token_types]
        token_starts = np.flatnonzero(~(is_slot & is_continuation[:-1]))
        values = np.add.reduceat(hashes, token_starts)
        is_slot = is_slot[token_starts]
        # Salt with the mode so that identical windows from different modes hash differently.
        symbols = np.where(is_slot, token_types[token_starts], values) + np.uint64(
            mode << 8
        )
        offsets = np.searchsorted(token_starts, words.offsets)
        yield Template(mode, RollingHash(symbols), is_slot, values, offsets)
