"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stallbook.llm.batches import ddl_to_arrow_schema

# Names that the operators use for intermediate and output columns.
COLLIDING_COLUMN_NAMES = (
    "address bits bucket_1 copies count digest fingerprint found Hash key _key kept label range"
    " route row score serial shard size slot tokens window word with.dot"
).split()


def random_text(seed: int, num_words: int) -> str:
    """Generate deterministic random words. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blank and very long texts, duplicates, and min/max int64 ids."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c"),
        (904, "One"),
        (905, "TWO\u00a0words İÉß \x00 😀"),
        (906, random_text(906, 60_000)),
        (907, random_text(907, 40)),
        (907, random_text(907, 40)),
        (None, random_text(908, 40)),
        (None, random_text(909, 40)),
        (None, None),
        (-(2**63), random_text(910, 30)),
        (2**63 - 1, random_text(910, 30)),
    ]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows, adding a column for each name in ``COLLIDING_COLUMN_NAMES``."""
    arrow_schema = ddl_to_arrow_schema(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).withColumns(
        {name: lit(name) for name in COLLIDING_COLUMN_NAMES}
    )


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a test DataFrame from ``(doc_id, text)`` rows using ``table``."""
    return table(spark, "doc_id long, text string", rows)


def collect_documents(df: DataFrame) -> list[tuple]:
    """Collect ``(doc_id, text)`` pairs, asserting that the other columns are unchanged."""
    assert df.columns == ["doc_id", "text", *COLLIDING_COLUMN_NAMES]
    rows = df.collect()
    assert all(list(row[2:]) == COLLIDING_COLUMN_NAMES for row in rows)
    return [row[:2] for row in rows]


def sha256_hex(text: str | None) -> str:
    """Return the SHA-256 hex digest of a text, treating null as an empty string."""
    return sha256((text or "").encode()).hexdigest()
