"""Longest common subsequence (LCS) of two lists of lines, in linear space (Hirschberg, 1975)."""

import operator
from collections.abc import Sequence
from itertools import takewhile

import numpy as np


def find_lcs_indices(left: Sequence[str], right: Sequence[str]) -> set[int]:
    """Return the indices in ``left`` of a longest common subsequence with ``right``.

    When a line has several possible matches, the common prefix and suffix take precedence.
    """
    prefix_len = _common_prefix_length(left, right)
    suffix_start = len(left) - _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    right = right[prefix_len : len(right) - len(left) + suffix_start]
    line_ids = {
        line: line_id
        for line_id, line in enumerate(
            set(left[prefix_len:suffix_start]).intersection(right)
        )
    }
    indices = [i for i in range(prefix_len, suffix_start) if left[i] in line_ids]
    left_ids = np.array([line_ids[left[i]] for i in indices])
    right_ids = np.array([line_ids[line] for line in right if line in line_ids])
    return {
        *range(prefix_len),
        *_align_sequences(left_ids, right_ids, indices),
        *range(suffix_start, len(left)),
    }


def _align_sequences(
    left: np.ndarray, right: np.ndarray, indices: list[int]
) -> list[int]:
    if np.array_equal(left, right):
        return indices
    if min(len(left), len(right)) <= 1:
        return [indices[k] for k in np.flatnonzero(np.isin(left, right))[:1]]
    mid = len(left) // 2
    forward = _lcs_lengths(left[:mid], right)
    backward = _lcs_lengths(left[mid:][::-1], right[::-1])
    split_index = np.argmax(forward + backward[::-1])
    first_half = _align_sequences(left[:mid], right[:split_index], indices[:mid])
    return first_half + _align_sequences(left[mid:], right[split_index:], indices[mid:])


def _common_prefix_length(left: Sequence[str], right: Sequence[str]) -> int:
    return sum(takewhile(bool, map(operator.eq, left, right)))


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` with each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for line_id in left:
        lengths[1:] = np.maximum.accumulate(
            np.where(right == line_id, lengths[:-1] + 1, lengths[1:])
        )
    return lengths
