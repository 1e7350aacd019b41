"""Test that CSV parsing is independent of input splits. Malformed records are synthetic."""

import gzip
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from stallbook import CsvFiles, Warehouse, queries
from stallbook.cli import main
from stallbook.plans import export_folder
from stallbook.plans.cleaning import (
    ReconciliationError,
    BadRecordError,
    MissingTableError,
    ingest_table,
)
from stallbook.sources.raw_csv import (
    MAX_HEADER_CELLS_KEY,
    MAX_RECORD_BYTES_KEY,
    read_delivery,
)
from tests.support import assert_same_rows, collect_rows
from tests.test_cleaning import write_records_as_files, write_delivery

HEADER = b"seller_id,seller_city,seller_state"


@pytest.fixture(params=[24, 1 << 27], ids=["many_blocks", "one_block"])
def splitting(spark, request) -> SparkSession:
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    return session


def write_files(folder, files: dict[str, bytes]) -> str:
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return str(folder)


def test_valid_and_rejected_records_do_not_depend_on_split_size(splitting, tmp_path):
    files = {
        "sellers_1.csv": HEADER
        + b'\r\ns1,"a\r\nb",VL\r\ns2,"x,y"z,QR\r\n\r\ns3,short\r\n',
        "sellers_2 a+b.csv": b'\xef\xbb\xbfseller_state,seller_id\nZM,"s\n\n4"\n1,2,3',
        "sellers_3.csv.gz": gzip.compress(b"seller_id\ns5\n"),
    }
    sellers = read_delivery(splitting, write_files(tmp_path, files), ["sellers"])[
        "sellers"
    ]
    expected_valid = [
        ("s1", "a\r\nb", "VL"),
        ("s\n\n4", None, "ZM"),
        ("s5", None, None),
    ]
    assert_same_rows(collect_rows(sellers.good()), expected_valid)
    assert sorted(collect_rows(sellers.rejected())) == [
        ("sellers_1.csv", 2, 's2,"x,y"z,QR', "4 fields instead of 3"),
        ("sellers_1.csv", 3, "s3,short", "2 fields instead of 3"),
        ("sellers_2 a+b.csv", 2, "1,2,3", "3 fields instead of 2"),
    ]


@pytest.mark.parametrize(
    ("ending", "limit"), [(b"", 10**6), (b'",VL\n', 300)], ids=["open", "long"]
)
def test_unclosed_or_oversized_quoted_field_raises(splitting, tmp_path, ending, limit):
    splitting.conf.set(MAX_RECORD_BYTES_KEY, limit)
    write_files(
        tmp_path,
        {"sellers.csv": HEADER + b'\ns,,\ns,"open\n' + b"s,,\n" * 100 + ending},
    )
    with pytest.raises(
        PySparkException, match="Record 2 of sellers.csv .* never closed"
    ):
        ingest_table(splitting, tmp_path, "sellers")


def test_csv_files_match_landed_records_for_all_tables(spark, messy, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    landed_tables = read_delivery(spark, messy)
    csv_tables = read_delivery(session, write_records_as_files(messy, tmp_path / "raw"))
    assert len(csv_tables) == 9
    for name, table in csv_tables.items():
        assert_same_rows(
            collect_rows(table.records), collect_rows(landed_tables[name].records)
        )


def test_amounts_round_to_cents_half_away_from_zero(spark, tmp_path):
    folder = write_delivery(
        tmp_path, "order_items", "price", "12.344", "12.345", "-12.345"
    )
    prices = sorted(
        row.price for row in ingest_table(spark, folder, "order_items").collect()
    )
    assert prices == [Decimal("-12.35"), Decimal("12.34"), Decimal("12.35")]


def test_header_cell_limit_is_configurable(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(MAX_HEADER_CELLS_KEY, 2)
    with pytest.raises(ValueError, match=MAX_HEADER_CELLS_KEY):
        read_delivery(session, write_delivery(tmp_path, "sellers", HEADER.decode()))


def test_export_load_uses_custom_patterns_and_reports_every_file(spark, tmp_path):
    files = {
        "shop_a.csv": HEADER + b'\ns1,"two\nlines",VL\ns1,"two\nlines",VL\nbad\n',
        "shop_b.csv": b"seller_state,seller_id\nQR,s2",
        "shop_c.csv": HEADER,
        "shop_d.csv": b"",
        "SHOP_e.csv": HEADER + b"\ns9,,\n",
    }
    folder = write_files(tmp_path / "in", files)
    warehouse = Warehouse.open(spark, tmp_path / "out")
    for name in ("products", "sellers"):
        warehouse.staging().replace(name, spark.range(7))
    pattern_args = ["--pattern", "sellers=shop_*.csv", "--pattern", "products=goods*"]
    main(
        [
            "load_export_folder",
            "--input",
            folder,
            "--output",
            warehouse.root,
            *pattern_args,
        ]
    )

    assert sorted(collect_rows(warehouse.report("export").read("files"))) == [
        ("SHOP_e.csv", None, None, None, None),
        ("shop_a.csv", "sellers", 3, 1, 2),
        ("shop_b.csv", "sellers", 1, 0, 1),
        ("shop_c.csv", "sellers", 0, 0, 0),
        ("shop_d.csv", "sellers", 0, 0, 0),
    ]
    staged_rows = sorted(collect_rows(spark.table("staging.sellers")))
    assert staged_rows == [*[("s1", "two\nlines", "VL")] * 2, ("s2", None, "QR")]
    rejected_rows = collect_rows(
        spark.read.parquet(warehouse.path("rejected", "export"))
    )
    assert rejected_rows == [
        ("sellers", "shop_a.csv", 3, "bad", "1 fields instead of 3")
    ]
    assert spark.table("staging.products").count() == 7
    assert ("products",) in collect_rows(
        warehouse.report("export").read("missing_tables")
    )


@pytest.mark.parametrize(
    ("record", "error"), [(b"bad", BadRecordError), (b"s,,", MissingTableError)]
)
def test_strict_export_load_fails_before_writing(spark, tmp_path, record, error):
    folder = write_files(tmp_path / "in", {"sellers.csv": HEADER + b"\n" + record})
    with pytest.raises(error):
        queries.load_export_folder(spark, folder, tmp_path / "out", strict=True)
    assert not (tmp_path / "out").exists()


def test_export_load_detects_row_count_mismatch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        export_folder, "replace_staging", lambda *_: {"sellers": spark.range(1)}
    )
    folder = write_files(tmp_path, {"sellers.csv": b"seller_id\na\nb"})
    with pytest.raises(ReconciliationError, match="2 read, 0 rejected, 1 stored"):
        queries.load_export_folder(spark, folder)


def test_file_matching_multiple_tables_raises(spark, tmp_path):
    folder = write_files(tmp_path, {"a.csv": HEADER})
    source = CsvFiles(folder, {"sellers": "a*", "products": "*.csv"})
    with pytest.raises(ValueError, match="products and sellers"):
        queries.load_export_folder(spark, source)
