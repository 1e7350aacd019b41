"""Tests for staging, publishing, modelling and report outputs, and that reruns overwrite them."""

import json
import math
import random

import pytest
from pyspark.sql.functions import lit, nanvl

from stallbook import Marketplace, Slicers, Warehouse, queries
from stallbook.definitions import get_sql_definition
from stallbook.plans.reports import KEY_METRIC_TABLES
from stallbook.schemas import CORE_SCHEMAS
from stallbook.sources.processed_csv import write_processed
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_rows,
    collect_rows,
    run_sql,
)


def test_processed_csv_round_trips_special_characters(spark, tmp_path):
    # Generate random strings from characters that commonly break CSV parsing.
    rng = random.Random(5)
    characters = "a \",\\\n\r#\0\t'é😀\N{BYTE ORDER MARK}\N{LINE SEPARATOR}"
    rows = [
        ["".join(rng.choices(characters, k=rng.randrange(6))) or None for _ in range(2)]
        for _ in range(5000)
    ]
    df = spark.createDataFrame(rows, "first string, `last, odd` string")
    assert_same_rows(collect_rows(write_processed(df, str(tmp_path / "csv"))), rows)


def replace_nan_with_zero(spark, input_dir: str) -> Marketplace:
    """Load the tables with NaN coordinates set to zero, as the embedded database cannot store NaN."""
    market = Marketplace.open(spark, input_dir)
    filled_columns = {
        name: nanvl(name, lit(0.0)) for name in ("geolocation_lat", "geolocation_lng")
    }
    return market.with_tables(
        geolocations=market["geolocations"].withColumns(filled_columns)
    )


def test_star_schema_writes_four_tables_and_rerun_overwrites_them(
    spark, sample, messy, tmp_path
):
    for input_dir in (sample, messy):
        fact_df = queries.build_star_schema(spark, input_dir, tmp_path)
    for query in (queries.dim_products, queries.dim_date, queries.fact_order_items):
        assert_matches_sql(
            spark.table(f"analytics.{query.__name__}"), messy, get_sql_definition(query)
        )
    assert_matches_sql(
        spark.table("analytics.order_reviews"), messy, "FROM order_reviews"
    )
    row_counts = dict(
        collect_rows(
            Warehouse.open(spark, tmp_path).report("star_schema").read("row_counts")
        )
    )
    num_items = len(read_rows(messy, "order_items"))
    assert row_counts == {"order_items": num_items, "fact_order_items": fact_df.count()}


def test_order_facts_are_overwritten_on_rerun_and_feed_dashboard(
    spark, sample, messy, tmp_path
):
    for input_dir in (sample, messy):
        facts_df = queries.build_order_facts(spark, input_dir, tmp_path)
    assert_matches_sql(facts_df, messy, get_sql_definition(queries.build_order_facts))

    facts_only_market = Marketplace.from_tables(
        order_facts=spark.table("analytics.order_facts")
    )
    slicers = Slicers(months=["2018-02"], states=["VL", "QR"])
    expected = collect_rows(queries.executive_page(spark, messy, slicers))
    assert (
        expected
        and collect_rows(queries.executive_page(spark, facts_only_market, slicers))
        == expected
    )


def test_warehouse_from_another_session_can_be_registered(spark, messy, tmp_path):
    queries.build_order_facts(spark, messy, tmp_path)
    Warehouse.open(spark, tmp_path).staging().replace("sellers", spark.range(3))
    for _ in range(2):
        Warehouse(spark, str(tmp_path), schema_prefix="reopened_").register()
    assert spark.table("reopened_staging.sellers").count() == 3
    assert_same_rows(
        collect_rows(spark.table("reopened_analytics.order_facts")),
        collect_rows(spark.table("analytics.order_facts")),
    )


def test_temporary_warehouses_use_isolated_schemas(spark):
    warehouse_a = Warehouse.open(spark, None)
    warehouse_b = Warehouse.open(spark, None)
    assert warehouse_a.root != warehouse_b.root
    assert (
        len({warehouse_a.staging().schema, warehouse_b.staging().schema, "staging"})
        == 3
    )


def test_key_metrics_report_writes_every_table(spark, messy, tmp_path):
    queries.key_metrics_report(spark, messy, tmp_path)
    report = Warehouse.open(spark, tmp_path).report("key_metrics")
    for query in KEY_METRIC_TABLES:
        expected = run_sql(messy, get_sql_definition(query)).fetchall()
        assert_same_rows(collect_rows(report.read(query.__name__)), expected)


def test_quality_report_lists_most_duplicated_keys(spark, messy, tmp_path):
    queries.data_quality_report(spark, messy, tmp_path)
    report = Warehouse.open(spark, tmp_path).report("quality")
    for name in ("repeat_customers", "multi_payment_orders", "multi_review_orders"):
        assert_matches_sql(
            report.read(name), messy, get_sql_definition(getattr(queries, name))
        )


@pytest.mark.parametrize("tables", ["messy", "empty"])
def test_profile_covers_every_column_and_previews_every_table(
    spark, request, tmp_path, tables
):
    input_dir = request.getfixturevalue(tables)
    profile_df = queries.profile_tables(spark, input_dir, tmp_path)
    previews = collect_rows(
        Warehouse.open(spark, tmp_path).report("profile").read("previews")
    )

    expected = []
    for table, schema in CORE_SCHEMAS.items():
        rows = read_rows(input_dir, table)
        for position, column in enumerate(schema.names, start=1):
            non_null_count = sum(
                row[column] is not None and row[column] == row[column] for row in rows
            )
            expected.append(
                (
                    table,
                    column,
                    position,
                    len(rows),
                    len(schema),
                    non_null_count,
                    len(rows) - non_null_count,
                )
            )
        preview_columns = [
            list(json.loads(record)) for name, record in previews if name == table
        ]
        assert preview_columns == [schema.names] * min(10, len(rows))
    assert_same_rows(collect_rows(profile_df.drop("dtype")), expected)
