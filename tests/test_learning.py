"""Test the ML models for label correctness, holdout accuracy, target leakage and determinism."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from stallbook import Marketplace, Warehouse, queries
from stallbook.schemas import CORE_TABLES
from tests.support import assert_same_rows, collect_rows, run_sql

ORDER_LABELS_SQL = """
    SELECT DISTINCT order_id,
        if(order_status = 'delivered',
            order_delivered_customer_date > order_estimated_delivery_date, NULL) AS is_late,
        CASE WHEN is_late IS NULL THEN 'score'
            WHEN order_purchase_timestamp < '2018-06-01' THEN 'train' ELSE 'test' END,
        epoch(order_estimated_delivery_date - order_purchase_timestamp) AS promised
    FROM market_orders WHERE promised IS NOT NULL"""

DATED_ORDERS_SQL = """
    SELECT DISTINCT customer_unique_id AS person, order_id, order_purchase_timestamp AS bought
    FROM market_orders JOIN customers USING (customer_id)
    WHERE person IS NOT NULL AND bought IS NOT NULL"""

BUYER_LABELS_SQL = f"""
    SELECT person, order_id,
        (SELECT min(review_score) FROM order_reviews WHERE order_id = dated.order_id),
        count(*) OVER (PARTITION BY person) > 1,
        if(bought < '2018-03-01', 'train', 'test')
    FROM ({DATED_ORDERS_SQL}) AS dated
    QUALIFY row_number() OVER (PARTITION BY person ORDER BY bought, order_id) = 1"""

BUYER_FEATURES_SQL = f"""
    SELECT person,
        (SELECT max(order_purchase_timestamp)::DATE FROM market_orders) - max(bought)::DATE,
        count(DISTINCT order_id),
        coalesce(sum(payment_value), 0)
    FROM ({DATED_ORDERS_SQL}) LEFT JOIN order_payments USING (order_id)
    GROUP BY person"""


def area_under_roc(labels, scores) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly."""
    labels = np.array(labels)
    scores = np.array(scores)
    return float(np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def read_reported_auc(spark, output, model_name: str) -> dict[str, float]:
    quality_df = Warehouse.open(spark, output).report(model_name).read("quality")
    return dict(collect_rows(quality_df, "ranking", "area_under_roc"))


def repartition_tables(spark, folder: str) -> Marketplace:
    tables = Marketplace.open(spark, folder).tables(CORE_TABLES)
    return Marketplace.from_tables(
        **{name: df.repartition(5) for name, df in tables.items()}
    )


@pytest.mark.parametrize("tables", ["sample", "large_sample"])
def test_late_delivery_model_outperforms_promised_time_baseline(
    spark, request, tmp_path, tables
):
    folder = request.getfixturevalue(tables)
    labels = run_sql(folder, ORDER_LABELS_SQL).fetchall()
    rows = collect_rows(queries.late_delivery_model(spark, folder, tmp_path))
    assert_same_rows((row[:3] for row in rows), (row[:3] for row in labels))

    model_auc = area_under_roc(
        *zip(*[(late, p) for _, late, split, p in rows if split == "test"])
    )
    baseline_auc = area_under_roc(
        *zip(*[(late, -t) for _, late, split, t in labels if split == "test"])
    )
    assert model_auc > baseline_auc + 0.03
    assert read_reported_auc(spark, tmp_path, "late_delivery_model") == pytest.approx(
        {"model": model_auc, "shortest_promise_first": baseline_auc}
    )


@pytest.mark.parametrize("tables", ["sample", "large_sample"])
def test_repeat_purchase_model_is_comparable_to_review_score_baseline(
    spark, request, tmp_path, tables
):
    folder = request.getfixturevalue(tables)
    rows = queries.repeat_purchase_model(spark, folder, tmp_path).collect()
    assert_same_rows(
        (row[:5] for row in rows), run_sql(folder, BUYER_LABELS_SQL).fetchall()
    )

    test_rows = [row for row in rows if row.split == "test"]
    labels = [row.repeated for row in test_rows]
    model_auc = area_under_roc(labels, [row.repeat_probability for row in test_rows])
    baseline_auc = area_under_roc(labels, [row.first_score or 4 for row in test_rows])
    assert model_auc > max(baseline_auc - 0.02, 0.55)
    assert read_reported_auc(spark, tmp_path, "repeat_purchase_model") == pytest.approx(
        {"model": model_auc, "highest_score_first": baseline_auc}
    )


@pytest.mark.parametrize("tables", ["messy", "empty"])
@pytest.mark.parametrize(
    ("model", "labels", "width"),
    [
        (queries.late_delivery_model, ORDER_LABELS_SQL, 3),
        (queries.repeat_purchase_model, BUYER_LABELS_SQL, 5),
    ],
    ids=["late_delivery", "repeat_purchase"],
)
def test_models_score_all_rows_of_messy_or_empty_input(
    spark, request, tables, model, labels, width
):
    folder = request.getfixturevalue(tables)
    rows = collect_rows(model(spark, folder))
    expected = run_sql(folder, labels).fetchall()
    assert_same_rows((row[:width] for row in rows), (row[:width] for row in expected))
    assert all(0 <= row[-1] <= 1 for row in rows)


def test_late_probabilities_do_not_depend_on_test_labels_or_partitioning(spark, sample):
    market = repartition_tables(spark, sample)
    is_training = col("order_purchase_timestamp") < "2018-06-01"
    masked_orders_df = market["market_orders"].withColumns(
        {
            name: when(is_training, col(name))
            for name in (
                "order_status",
                "order_delivered_customer_date",
                "order_approved_at",
            )
        }
    )
    original_scores, masked_scores = (
        dict(
            collect_rows(
                queries.late_delivery_model(spark, source),
                "order_id",
                "late_probability",
            )
        )
        for source in (sample, market.with_tables(market_orders=masked_orders_df))
    )
    assert original_scores == masked_scores


@pytest.mark.parametrize(
    "query", [queries.repeat_purchase_model, queries.customer_segments]
)
def test_result_does_not_depend_on_partitioning(spark, sample, query):
    assert set(collect_rows(query(spark, sample))) == set(
        collect_rows(query(spark, repartition_tables(spark, sample)))
    )


@pytest.mark.parametrize("tables", ["sample", "messy"])
def test_segments_have_lower_inertia_than_spending_quartiles(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = collect_rows(queries.customer_segments(spark, folder))
    assert_same_rows(
        (row[:4] for row in rows), run_sql(folder, BUYER_FEATURES_SQL).fetchall()
    )

    recency, frequency, spend, segments = np.array(
        [row[1:] for row in rows], dtype=float
    ).T
    features = np.column_stack([recency, np.log(frequency), np.log1p(spend.clip(0))])
    features /= features.std(axis=0)

    def compute_inertia(labels) -> float:
        clusters = (features[labels == label] for label in set(labels))
        return sum(len(points) * points.var(axis=0).sum() for points in clusters)

    assert set(segments) == {1, 2, 3, 4}
    assert compute_inertia(segments) < compute_inertia(
        np.searchsorted(np.quantile(spend, [0.25, 0.5, 0.75]), spend)
    )


def test_segments_are_empty_for_empty_input(spark, empty):
    assert queries.customer_segments(spark, empty).isEmpty()
