"""Test the physical plan properties required to scale to large inputs."""

import inspect
import re
from types import SimpleNamespace

import pytest

from stallbook import Slicers, queries
from stallbook.operators import salting
from stallbook.session import (
    CHECKPOINT_DIR_KEY,
    LOCAL_SCRATCH_ENV_VAR,
    new_scratch_path,
)
from tests.support import get_physical_plan

LAZY_QUERIES = [
    query
    for query in (getattr(queries, name) for name in queries.__all__)
    if query.__module__.split(".")[1] in ("analytics", "dashboard", "model", "quality")
    and "output" not in inspect.signature(query).parameters
]


@pytest.mark.parametrize("query", LAZY_QUERIES)
def test_plan_has_no_python_udfs_or_cross_joins(spark, empty, query):
    assert not re.search(
        "Python|Cartesian|NestedLoop", get_physical_plan(query(spark, empty))
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.delivery_stats,
        queries.delivery_days_distribution,
        queries.delay_histogram,
        queries.delay_box_stats,
        queries.customer_service_page,
        queries.order_spike_days,
        queries.review_score_distribution,
    ],
)
def test_single_table_report_scans_once(spark, sample, query):
    assert get_physical_plan(query(spark, sample)).count("FileScan") == 1


def test_numeric_profile_scans_each_of_its_three_tables_twice(spark, sample):
    assert (
        get_physical_plan(queries.describe_numeric(spark, sample)).count("FileScan")
        == 6
    )


def test_category_scorecard_scans_items_once_without_expand(spark, sample):
    scorecard_df = queries.category_performance(spark, sample)
    scorecard_df.collect()
    assert "Expand" not in get_physical_plan(scorecard_df)
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^\]]*price", get_physical_plan(scorecard_df)
            )
        )
        == 1
    )


def test_large_payments_table_is_semi_joined_before_aggregation(
    spark, sample, monkeypatch
):
    monkeypatch.setattr(salting, "SMALL_INPUT_BYTES", 0)
    plan = get_physical_plan(
        queries.sliced_kpis(spark, sample, Slicers(months=["2018-02"]))
    )
    assert re.search(r"partial_sum\(.*payment_value.*\n.*Join .*LeftSemi", plan)


def test_top_and_bottom_rankings_share_one_scan(spark, sample):
    ranking_df = queries.category_revenue_extremes(spark, sample)
    ranking_df.collect()
    assert (
        len(
            re.findall(
                r"FileScan parquet \[product_id#\d+,price",
                get_physical_plan(ranking_df),
            )
        )
        == 1
    )


def test_slicer_filters_are_pushed_down_and_unused_tables_are_not_scanned(
    spark, sample
):
    slicers = Slicers(months=["2018-02"], states=["VL"])
    plan = get_physical_plan(queries.status_funnel(spark, sample, slicers))
    assert plan.count("FileScan") == 2
    assert re.search(
        r"PushedFilters: \[[^\]]*\(order_purchase_timestamp,2018-02-01", plan
    )
    assert re.search(r"PushedFilters: \[[^\]]*\(customer_state,VL", plan)


def test_scratch_path_is_under_shared_checkpoint_dir(spark):
    assert new_scratch_path(spark).startswith(spark.conf.get(CHECKPOINT_DIR_KEY))


def test_checkpoint_dir_is_required_except_in_local_mode(monkeypatch):
    def make_fake_session(master: str) -> SimpleNamespace:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf={"spark.sql.warehouse.dir": "/tables"}, sparkContext=context
        )

    monkeypatch.delenv(LOCAL_SCRATCH_ENV_VAR, raising=False)
    assert new_scratch_path(make_fake_session("local[2]")).startswith("/tables/")
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(make_fake_session("yarn"))
