"""Tests that batching for Python tasks bounds batch size and keeps rows intact and in order."""

import pyarrow as pa

from stallbook.llm.batches import chunk_rows, split_text_batches

TEXTS = ["x" * length for length in (0, 4, 4, 50, 0, 0, 0, 0, 9, 9, 1)]


def test_split_batches_exceed_size_limit_by_at_most_one_text():
    batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in ([], TEXTS)
    ]
    chunks = [chunk["text"].to_pylist() for chunk in split_text_batches(batches, 10)]
    assert sum(chunks, []) == TEXTS
    assert all(chunk and len("".join(chunk[1:])) <= 10 for chunk in chunks)


def test_chunk_rows_splits_at_row_or_character_limit():
    chunks = list(chunk_rows(enumerate(TEXTS), 3, 8))
    assert sum(chunks, []) == list(enumerate(TEXTS))
    assert [len(chunk) for chunk in chunks] == [3, 1, 3, 2, 1, 1]
