"""Test raw data ingestion against a reference parser built on Python's ``csv`` module."""

import csv
import datetime
import io
import random
import re
from collections import defaultdict
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from stallbook import CsvFiles, Warehouse, queries
from stallbook.definitions import get_sql_definition
from stallbook.plans import cleaning, refresh
from stallbook.plans.cleaning import (
    ReconciliationError,
    BadRecordError,
    MissingTableError,
    ingest_table,
)
from stallbook.schemas import CORE_SCHEMAS, CORE_TABLES, DOUBLE, INT, MONEY, TIMESTAMP
from stallbook.sources import csv_lines, raw_csv
from stallbook.sources.processed_csv import read_processed, write_processed
from tests.messy import format_csv_line
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_rows,
    collect_rows,
    write_tables,
)

TYPE_PARSERS = {
    INT: (r"-?\d+(\.0)?", lambda text: int(float(text))),
    MONEY: (r"-?\d+(\.\d+)?", Decimal),
    DOUBLE: (r"-?\d+(\.\d+)?", float),
    TIMESTAMP: (r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", datetime.datetime.fromisoformat),
}


def parse_with_reference(
    folder: str,
) -> tuple[dict[str, list[dict]], dict[str, list[dict]]]:
    """Return the typed valid rows and the rejected records, each keyed by table name."""
    valid = defaultdict(list)
    rejected = defaultdict(list)
    headers = {}
    for record in sorted(
        read_rows(folder, "csv_records"), key=lambda row: row["record_no"]
    ):
        table, text = record["table_name"], record["record_text"]
        if record["record_no"] == 0:
            headers[record["file_name"]] = parse_csv_fields(
                text.removeprefix("\N{BYTE ORDER MARK}")
            )
            continue
        try:
            fields = zip(
                headers[record["file_name"]], parse_csv_fields(text), strict=True
            )
            values = {name: parse_value(table, name, text) for name, text in fields}
            valid[table].append(dict.fromkeys(CORE_SCHEMAS[table].names) | values)
        except ValueError:
            rejected[table].append(record)
    return valid, rejected


def parse_csv_fields(text: str) -> list[str]:
    return next(csv.reader(io.StringIO(text, newline="")), [])


def parse_value(table: str, column: str, text: str):
    schema = CORE_SCHEMAS[table]
    if (
        not text
        or column not in schema.names
        or schema[column].dataType not in TYPE_PARSERS
    ):
        return text or None
    pattern, parse = TYPE_PARSERS[schema[column].dataType]
    if not re.fullmatch(pattern, text):
        raise ValueError(text)
    return parse(text)


def write_records_as_files(folder: str, target: Path, tables=CORE_TABLES) -> str:
    """Reconstruct the source CSV files from the landed records."""
    lines_by_file = defaultdict(list)
    for record in sorted(
        read_rows(folder, "csv_records"), key=lambda row: row["record_no"]
    ):
        if record["table_name"] in tables:
            lines_by_file[record["file_name"]].append(record["record_text"])
    target.mkdir()
    for name, records in lines_by_file.items():
        (target / name).write_text("\n".join(records), encoding="utf-8", newline="")
    return str(target)


def write_delivery(folder: Path, table: str, *lines: str) -> str:
    metadata = {"table_name": table, "file_name": f"{table}.csv"}
    records = [
        {**metadata, "record_no": n, "record_text": line}
        for n, line in enumerate(lines)
    ]
    return write_tables(folder, csv_records=records)


@pytest.mark.parametrize("tables", ["sample", "messy", "empty"])
@pytest.mark.parametrize(
    ("query", "table"),
    [
        (queries.ingest_orders_csv, "market_orders"),
        (queries.ingest_reviews_csv, "order_reviews"),
        (queries.ingest_products_csv, "products"),
    ],
)
def test_ingest_returns_valid_rows_and_stores_rejected_records(
    spark, request, tmp_path, tables, query, table
):
    folder = request.getfixturevalue(tables)
    valid, rejected = parse_with_reference(folder)
    assert_same_rows(
        collect_rows(query(spark, folder, tmp_path)),
        (row.values() for row in valid[table]),
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected/{table}")
    assert_same_rows(
        collect_rows(rejected_df, "record_text"),
        ([row["record_text"]] for row in rejected[table]),
    )


def test_cleaning_reconciles_row_counts_and_rerun_overwrites_output(
    spark, sample, messy, tmp_path
):
    for folder in (sample, messy):
        valid, rejected = parse_with_reference(folder)
        expected = [
            (
                table,
                len(rows) + len(rejected[table]),
                len(rejected[table]),
                len(rows),
                sum(value is None for row in rows for value in row.values()),
            )
            for table, rows in valid.items()
        ]
        assert_same_rows(
            collect_rows(queries.clean_raw_files(spark, folder, tmp_path)), expected
        )

    for table, rows in valid.items():
        processed_df = read_processed(
            spark, f"{tmp_path}/processed/{table}", CORE_SCHEMAS[table]
        )
        assert_same_rows(collect_rows(processed_df), (row.values() for row in rows))
    checks = Warehouse.open(spark, tmp_path).report("checks")
    assert (checks.read("duplicates").count(), checks.read("orphans").count()) == (
        12,
        10,
    )


def test_rejected_records_include_source_location(spark, messy):
    columns = ("table_name", "file_name", "record_no", "record_text")
    _, rejected = parse_with_reference(messy)
    expected = (
        [record[name] for name in columns]
        for records in rejected.values()
        for record in records
    )
    assert_same_rows(
        collect_rows(queries.rejected_records(spark, messy), *columns), expected
    )


def test_rejected_records_include_rejection_reason(spark, tmp_path):
    # Synthetic records, deliberately malformed.
    reasons = {
        "a,1": "2 fields instead of 3",
        "": "1 fields instead of 3",
        "a,1,2,": "4 fields instead of 3",
        "a,2.5,1": "order_item_id is not a valid int",
        "a,2147483648,1": "order_item_id is not a valid int",
        'a,"1\n",1': "order_item_id is not a valid int",
        'a,1,"12,50"': "price is not a valid decimal(12,2)",
        "a,1,10000000000": "price is not a valid decimal(12,2)",
    }
    folder = write_delivery(
        tmp_path, "order_items", "order_id,order_item_id,price", "a,-3.0,7", *reasons
    )
    assert (
        dict(
            collect_rows(
                queries.rejected_records(spark, folder), "record_text", "reason"
            )
        )
        == reasons
    )
    assert collect_rows(ingest_table(spark, folder, "order_items")) == [
        ("a", -3, None, None, 7, None)
    ]


def test_strict_mode_fails_before_writing(spark, tmp_path):
    folder = write_delivery(
        tmp_path, "market_orders", "order_id,order_approved_at", "a,2018-02-30 00:00:00"
    )
    with pytest.raises(BadRecordError, match="order_approved_at"):
        queries.clean_raw_files(spark, folder, tmp_path / "out", strict=True)
    assert not (tmp_path / "out").exists()


def test_strict_mode_fails_on_a_missing_table(spark, tmp_path):
    folder = write_delivery(tmp_path, "sellers", "seller_id", "s1")
    with pytest.raises(MissingTableError, match="market_orders"):
        queries.clean_raw_files(spark, folder, tmp_path / "out", strict=True)
    assert not (tmp_path / "out").exists()


def test_reconciliation_detects_unwritten_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        cleaning, "write_processed", lambda df, path: write_processed(df.limit(1), path)
    )
    with pytest.raises(
        ReconciliationError,
        match="'rows_read': 2, 'rows_rejected': 0, 'rows_written': 1",
    ):
        queries.clean_raw_files(
            spark, write_delivery(tmp_path, "sellers", "seller_id", "s1", "s2")
        )


def test_empty_delivery_returns_empty_reconciliation_report(spark, empty):
    assert queries.clean_raw_files(spark, empty).isEmpty()


@pytest.fixture
def small_blocks(spark) -> SparkSession:
    """Return a session that splits every input file into partitions of a few lines."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    return session


@pytest.mark.parametrize("session", ["spark", "small_blocks"])
@pytest.mark.parametrize("table", ["products", "market_orders"])
def test_csv_file_ingestion_matches_landed_records(
    request, messy, tmp_path, session, table
):
    spark = request.getfixturevalue(session)
    valid, rejected = parse_with_reference(messy)
    ingested_df = ingest_table(
        spark, write_records_as_files(messy, tmp_path / "raw", [table]), table, tmp_path
    )
    assert_same_rows(collect_rows(ingested_df), (row.values() for row in valid[table]))
    assert ingested_df.count() == len(valid[table])
    rejected_rows = collect_rows(
        spark.read.parquet(f"{tmp_path}/rejected/{table}"), "record_text"
    )
    assert_same_rows(
        (parse_csv_fields(text) for (text,) in rejected_rows),
        (parse_csv_fields(record["record_text"]) for record in rejected[table]),
    )


def test_record_boundaries_are_preserved_across_partitions(small_blocks, tmp_path):
    # Synthetic random records with many embedded quotes and line breaks.
    rng = random.Random(2)

    def generate_record() -> str:
        fields = ["".join(rng.choices('a",\n\r', k=rng.randrange(6))) for _ in range(3)]
        return format_csv_line(fields) + rng.choice(["", "", ',a stray 5" quote'])

    expected = []
    for name, line_ending in (("unix.csv", "\n"), ("windows.csv", "\r\n\r\n")):
        records = [generate_record() for _ in range(600)]
        records.insert(300, format_csv_line(["several blocks\n" * 200, "long"]))
        (tmp_path / name).write_text(line_ending.join(["", *records]), newline="")
        expected += [(name, record_no, text) for record_no, text in enumerate(records)]

    lines_df = small_blocks.read.text(str(tmp_path), lineSep="\n")
    actual = collect_rows(csv_lines.lines_to_records(lines_df))
    assert lines_df.rdd.getNumPartitions() > 40
    assert_same_rows(actual, expected)


def test_unclosed_quote_in_large_file_raises(small_blocks, tmp_path):
    small_blocks.conf.set(raw_csv.MAX_RECORD_BYTES_KEY, 300)
    (tmp_path / "sellers.csv").write_text(
        'seller_id,seller_city\ns,"open\n' + "s,city\n" * 400
    )
    with pytest.raises(PySparkException, match="never closed"):
        ingest_table(small_blocks, tmp_path, "sellers")


def test_ingest_supports_custom_file_patterns_and_crlf(spark, tmp_path):
    (tmp_path / "shops.csv").write_bytes(b"seller_state,seller_id\r\nVL,s1\r\n")
    source = CsvFiles(str(tmp_path), patterns={"sellers": "shop*.csv"})
    assert collect_rows(ingest_table(spark, source, "sellers")) == [("s1", None, "VL")]


def test_table_folder_maps_columns_by_each_file_header(spark, tmp_path):
    (tmp_path / "sellers").mkdir()
    (tmp_path / "sellers" / "a.csv").write_text("seller_id,seller_state\ns1,VL\n")
    assert collect_rows(ingest_table(spark, tmp_path, "sellers")) == [
        ("s1", None, "VL")
    ]

    (tmp_path / "sellers" / "b.csv").write_text("seller_state,seller_id\nQR,s2\n")
    rows = sorted(collect_rows(ingest_table(spark, tmp_path, "sellers")))
    assert rows == [("s1", None, "VL"), ("s2", None, "QR")]


def test_refresh_raises_on_empty_input_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        queries.refresh_warehouse(spark, tmp_path)


def test_refresh_resumes_after_interruption(spark, sample, tmp_path, monkeypatch):
    raw_dir = write_records_as_files(sample, tmp_path / "raw")
    output = tmp_path / "warehouse"
    valid, _ = parse_with_reference(sample)

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(refresh, "build_star_schema", interrupt)
        queries.refresh_warehouse(spark, raw_dir, output, run_id="monday")

    monkeypatch.setattr(refresh, "read_delivery", interrupt)
    report_df = queries.refresh_warehouse(spark, raw_dir, output, run_id="monday")
    typed_dir = write_tables(tmp_path / "typed", **valid)
    assert_matches_sql(
        report_df, typed_dir, get_sql_definition(queries.category_revenue)
    )
    for table, rows in valid.items():
        assert_same_rows(
            collect_rows(spark.table(f"staging.{table}")),
            (row.values() for row in rows),
        )
    with pytest.raises(InterruptedError):
        queries.refresh_warehouse(spark, raw_dir, output, run_id="tuesday")


def test_refresh_overwrites_delivered_tables_and_preserves_others(
    spark, messy, tmp_path
):
    output = tmp_path / "warehouse"
    typed_dir = write_tables(tmp_path / "typed", **parse_with_reference(messy)[0])
    report_df = queries.refresh_warehouse(spark, messy, output)
    assert_matches_sql(
        report_df, typed_dir, get_sql_definition(queries.category_revenue)
    )
    empty_items_dir = write_delivery(tmp_path / "next", "order_items", "order_id")
    assert queries.refresh_warehouse(spark, empty_items_dir, output).isEmpty()
    assert spark.table("analytics.fact_order_items").isEmpty()
    processed_df = read_processed(
        spark, f"{output}/processed/sellers", CORE_SCHEMAS["sellers"]
    )
    seller_count = len(read_rows(typed_dir, "sellers"))
    assert (
        spark.table("staging.sellers").count()
        == processed_df.count()
        == seller_count
        > 0
    )
