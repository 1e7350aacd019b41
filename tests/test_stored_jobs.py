"""Tests for the tables written by the checked layer, status history and delivery distance jobs."""

import datetime
import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit, pmod

from stallbook import Warehouse, queries
from stallbook.definitions import get_sql_definition
from stallbook.plans.checked_layer import FOREIGN_KEYS
from stallbook.sources.partitioned_table import PartitionedTable
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_rows,
    collect_rows,
    write_tables,
)
from tests.test_order_changes import list_data_files, with_updates


def test_rows_are_valid_or_quarantined_and_valid_rows_pass_revalidation(
    spark, messy, tmp_path
):
    warehouse = Warehouse.open(spark, tmp_path)
    first_run_rows = collect_rows(queries.build_checked_layer(spark, messy, warehouse))
    for table_name in FOREIGN_KEYS:
        valid_rows = collect_rows(warehouse.checked().read(table_name))
        quarantined_rows = collect_rows(
            warehouse.quarantine().read(table_name).drop("outcome")
        )
        assert len(valid_rows) == len(set(valid_rows))
        input_row_counts = Counter(
            tuple(row.values()) for row in read_rows(messy, table_name)
        )
        assert Counter(valid_rows + quarantined_rows) == input_row_counts

    rerun_df = queries.build_checked_layer(spark, warehouse.checked().folder, warehouse)
    assert_same_rows(
        collect_rows(rerun_df), [row for row in first_run_rows if row[1] == "kept"]
    )


def test_late_update_splits_existing_period_after_interrupted_run(
    spark, tmp_path, monkeypatch
):
    changes = [
        (1, "10:00", "a"),
        (2, "10:30", None),
        (3, "10:30", "a"),
        (4, "13:00", "a"),
    ]
    updates = [
        {
            "update_id": update_id,
            "order_id": "o",
            "changed_at": f"2018-01-01 {change_time}",
            "order_status": status,
        }
        for update_id, change_time, status in [*changes, changes[0]]
    ]
    input_dir = write_tables(tmp_path / "in", order_updates=updates)
    output_dir = tmp_path / "out"
    on_time_batch = with_updates(spark, input_dir, "update_id <> 2")
    initial_history_df = queries.build_status_history(spark, on_time_batch, output_dir)
    assert collect_rows(initial_history_df, "period_no", "update_count") == [(1, 3)]

    def fail_on_status_updates_write(
        table, *args, original_replace=PartitionedTable.replace
    ):
        if table.name == "status_updates":
            raise InterruptedError
        original_replace(table, *args)

    late_batch = with_updates(spark, input_dir, "update_id = 2")
    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(PartitionedTable, "replace", fail_on_status_updates_write)
        queries.build_status_history(spark, late_batch, output_dir)
    start_time, split_time = (
        datetime.datetime(2018, 1, 1, 10, minute) for minute in (0, 30)
    )
    assert sorted(
        collect_rows(
            queries.build_status_history(spark, late_batch, output_dir, buckets=3)
        )
    ) == [
        ("o", 1, "a", 1, start_time, split_time, 0.5),
        ("o", 2, None, 1, split_time, split_time, 0.0),
        ("o", 3, "a", 2, split_time, None, None),
    ]


def test_history_handles_out_of_order_batches_and_rerun_rewrites_no_files(
    spark, messy, tmp_path
):
    for batch in (1, 0):
        market = with_updates(spark, messy, pmod("update_id", lit(2)) == batch)
        queries.build_status_history(spark, market, tmp_path, buckets=2)
    files_before = list_data_files(tmp_path)
    history_df = queries.build_status_history(spark, messy, tmp_path)
    assert_matches_sql(
        history_df, messy, get_sql_definition(queries.build_status_history)
    )
    assert files_before and list_data_files(tmp_path) == files_before


def test_geocoding_normalizes_city_names(spark, tmp_path):
    points = [
        ("São Vale", 0, 0),
        ("São Vale", 0, 0),
        ("SAO VALE ", 0, 2),
        ("são vale", 91, 9),
    ]
    columns = (
        "geolocation_city",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_state",
    )
    seller_cities = {"near": "SÃO VALE", "far": "pole", "lost": "nowhere"}
    input_dir = write_tables(
        tmp_path / "in",
        geolocations=[
            dict(zip(columns, (*point, "VL"))) for point in [*points, ("Pole", 90, 1)]
        ],
        customers=[
            {"customer_id": "c", "customer_city": "são vale", "customer_state": "VL"}
        ],
        sellers=[
            {"seller_id": seller_id, "seller_city": city, "seller_state": "VL"}
            for seller_id, city in seller_cities.items()
        ],
        market_orders=[{"order_id": "o", "customer_id": "c"}] * 2,
        order_items=[
            {"order_id": "o", "seller_id": seller_id} for seller_id in seller_cities
        ],
    )
    warehouse = Warehouse.open(spark, tmp_path / "out")
    result_df = queries.build_delivery_distances(spark, input_dir, warehouse)
    equator_to_pole_km = pytest.approx(6371 * math.pi / 2)
    distances = dict(collect_rows(result_df, "seller_id", "distance_km"))
    assert distances == {"near": 0, "far": equator_to_pole_km, "lost": None}
    places = sorted(collect_rows(spark.table("analytics.places")))
    assert places == [("pole", "VL", 90, 1), ("sao vale", "VL", 0, 1)]
    geocoding_counts = sorted(
        collect_rows(warehouse.report("distances").read("located"))
    )
    assert geocoding_counts == [("customer", 1, 0), ("seller", 3, 1)]
