"""Test substring deduplication against a reference that stores every window in a set."""

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stallbook.llm import substring_dedup, windows
from stallbook.llm.batches import ddl_to_arrow_schema
from stallbook.llm.substring_dedup import (
    MAX_FAN_OUT,
    remove_duplicate_spans,
    find_duplicate_spans,
)
from tests.llm.corpus import create_documents_df, edge_case_documents, random_text
from tests.support import assert_same_rows, collect_rows

PASSAGE = random_text(1, 55)
ROWS = [
    *(
        (n, f"{random_text(100 + n, 25)} {PASSAGE}\n{random_text(200 + n, 7)}")
        for n in range(40, 10, -1)
    ),
    (1, " ".join(PASSAGE.split()[:19])),
    (2, "again " * 70),
    (3, f"{random_text(3, 20)}\t{random_text(3, 20)}"),
    (50, PASSAGE.upper()),
    (51, PASSAGE.replace(" ", " \r\n")),
    (52, f"{random_text(3, 20)} {PASSAGE}"),
    (None, PASSAGE),
    *edge_case_documents(),
]


def split_words(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def reference_removals() -> dict[int | None, set[int]]:
    seen, removed_positions = set(), defaultdict(set)
    for doc_id, text in sorted({row for row in ROWS if row[0] is not None}):
        words = split_words(text)
        for start in range(len(words) - 19):
            if (window := tuple(words[start : start + 20])) in seen:
                removed_positions[doc_id].update(range(start, start + 20))
            seen.add(window)
    return removed_positions


@pytest.mark.parametrize("fan_out", [MAX_FAN_OUT, 2], ids=["direct", "in_small_steps"])
def test_removes_duplicate_windows_after_first_occurrence(spark, monkeypatch, fan_out):
    if fan_out != MAX_FAN_OUT:
        monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 500)
        monkeypatch.setattr(windows, "WINDOWS_AT_ONCE", 50)
    removed_positions = reference_removals()
    expected = []
    for doc_id, text in ROWS:
        remaining_words = [
            word
            for k, word in enumerate(split_words(text))
            if k not in removed_positions[doc_id]
        ]
        expected.append(
            (
                doc_id,
                remaining_words,
                len(split_words(text)),
                len(removed_positions[doc_id]),
            )
        )
    actual = collect_rows(
        remove_duplicate_spans(create_documents_df(spark, ROWS), fan_out=fan_out)
    )
    assert_same_rows(
        [(doc_id, split_words(text), *counts) for doc_id, text, *counts in actual],
        expected,
    )


def test_spans_are_maximal_and_other_whitespace_is_preserved(spark):
    docs_df = create_documents_df(
        spark, [(1, "a b c . d e"), (2, "x\n\ny a b c d e  z\tw d e")]
    )
    assert sorted(collect_rows(find_duplicate_spans(docs_df, window_words=2))) == [
        (2, 2, 7),
        (2, 9, 11),
    ]
    deduplicated_df = remove_duplicate_spans(
        docs_df.repartition(3), window_words=2
    ).filter("doc_id = 2")
    assert collect_rows(deduplicated_df) == [(2, "x\n\ny z\tw ", 11, 7)]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(st.integers(-2, 2), *[st.integers(-(2**63), 2**63 - 1)] * 4)))
def test_packed_windows_round_trip(spark, rows):
    partition_keys, *columns = np.array(rows, np.int64).reshape(-1, 5).T
    packed = windows.pack_windows(
        partition_keys, **dict(zip(windows.Windows._fields, columns))
    )
    batch = pa.record_batch(
        packed, schema=ddl_to_arrow_schema(windows.PACKED_WINDOWS_SCHEMA)
    )
    unpacked = windows.Windows.joined(*windows.unpack_windows([batch]))
    assert list(zip(*unpacked)) == [
        row[1:] for row in sorted(rows, key=lambda row: row[0])
    ]


def test_empty_input_returns_empty_result(spark):
    assert remove_duplicate_spans(create_documents_df(spark, [])).isEmpty()
