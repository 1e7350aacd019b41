"""Test extendible hash sharding against a reference that splits buckets recursively."""

from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import coalesce, lit, xxhash64

from stallbook.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import create_documents_df, edge_case_documents, random_text
from tests.support import assert_same_rows, collect_rows

SHARD_SIZE_LIMIT = 4000
ROWS = [
    *((n, random_text(n if n % 3 else 0, n % 90)) for n in range(300)),
    *edge_case_documents(),
]


def size(text: str | None) -> int:
    return len((text or "").encode())


def split(rows: list[tuple], prefix: str = "") -> list[tuple]:
    if len(rows) <= 1 or sum(size(text) for _, text, _ in rows) <= SHARD_SIZE_LIMIT:
        return [(doc_id, text, f"b{prefix}") for doc_id, text, _ in rows]
    low, high = (
        [row for row in rows if row[2].startswith(prefix + bit)] for bit in "01"
    )
    return split(low, prefix + "0") + split(high, prefix + "1")


def test_splits_only_oversized_buckets_and_writes_one_file_per_shard(spark, tmp_path):
    docs_df = create_documents_df(spark, ROWS)
    output_dir = tmp_path / "shards"
    hashed_df = docs_df.select(
        "doc_id", "text", xxhash64("doc_id", coalesce("text", lit("")))
    )
    expected = split(
        [(*row, f"{row_hash % 2**64:064b}") for *row, row_hash in hashed_df.collect()]
    )
    written_df = write_shards(docs_df, str(output_dir), SHARD_SIZE_LIMIT)
    assert sorted(written_df.columns) == sorted(docs_df.columns)
    assert_same_rows(collect_rows(written_df, "doc_id", "text", "shard"), expected)
    assert len({len(shard) for *_, shard in expected}) > 2
    file_counts = Counter(path.parent.name for path in output_dir.glob("*/*.parquet"))
    assert file_counts == {f"shard={shard}": 1 for *_, shard in expected}


def test_duplicate_rows_exceeding_size_limit_are_spread_across_shards(spark):
    rows = [(7, random_text(7, 50))] * 100 + [
        (n, random_text(n, 50)) for n in range(8, 200)
    ]
    sharded_df = assign_shards(create_documents_df(spark, rows), SHARD_SIZE_LIMIT)
    shards = defaultdict(list)
    for *row, shard in collect_rows(sharded_df, "doc_id", "text", "shard"):
        shards[shard].append(row)
    assert_same_rows(sum(shards.values(), []), rows)
    assert (
        max(sum(size(text) for _, text in shard_rows) for shard_rows in shards.values())
        <= SHARD_SIZE_LIMIT
    )


def test_empty_input_writes_no_shards_and_existing_path_raises(spark, tmp_path):
    output_dir = str(tmp_path / "shards")
    assert write_shards(create_documents_df(spark, []), output_dir).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(create_documents_df(spark, []), output_dir)
