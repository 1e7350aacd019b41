"""Build the checked layer by moving duplicate and orphan rows to quarantine.

The checks shuffle row hashes and keys. Full rows are shuffled only if they are candidate duplicates
or orphans, and are then compared exactly. All other rows are written directly to the checked tables.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, xxhash64

from stallbook.functions.columns import column
from stallbook.functions.numbers import cast_amount, sum_or_zero
from stallbook.operators.joins import lookup_join
from stallbook.operators.keys import KEY_COLUMN, key_counts
from stallbook.operators.reshape import union_all, union_with_label
from stallbook.operators.salting import find_hot_join_keys, replicate_rows
from stallbook.operators.screening import (
    HASH_COLUMN,
    build_bloom_filters,
    find_duplicate_hashes,
    row_hash,
    split_by_bloom_filter,
)
from stallbook.plans.cleaning import ReconciliationError
from stallbook.session import map_concurrently, new_scratch_path
from stallbook.sources.files import materialize
from stallbook.sources.marketplace import Marketplace, Source
from stallbook.sources.warehouse import Output, Warehouse

KEPT, COPY = "kept", "copy"

# Each foreign key is (column, parent table, outcome if the value is missing from the parent).
_ORDER_FK = ("order_id", "market_orders", "unknown_order")
_PRODUCT_FK = ("product_id", "products", "unknown_product")
_SELLER_FK = ("seller_id", "sellers", "unknown_seller")
FOREIGN_KEYS = {
    "market_orders": (),
    "customers": (),
    "products": (),
    "sellers": (),
    "order_items": (_ORDER_FK, _PRODUCT_FK, _SELLER_FK),
    "order_payments": (_ORDER_FK,),
    "order_reviews": (_ORDER_FK,),
}
PARENT_TABLES = {
    key: parent
    for foreign_keys in FOREIGN_KEYS.values()
    for key, parent, _ in foreign_keys
}
AMOUNT_COLUMNS = {"order_items": "price", "order_payments": "payment_value"}


def build_checked_layer(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write the seven checked tables, quarantine duplicates and orphans, and reconcile both.

    Among identical rows, all but one get the outcome ``copy``. An item, payment or review is an
    orphan if its order, product or seller key (checked in that order) is non-null and missing from
    the parent table. Returns the stored row count and amount per table and ``outcome``. The job
    fails unless these totals match the input and the checked tables pass the same checks.
    """
    market = Marketplace.open(spark, source)
    warehouse = Warehouse.open(spark, output)
    checked = warehouse.checked()
    quarantine = warehouse.quarantine()
    inputs = map_concurrently(spark, market.whole, FOREIGN_KEYS)
    expected_totals = _reconciliation_totals(
        _build_reconciliation(
            {name: _with_outcome(df, KEPT) for name, df in inputs.items()}
        )
    )
    if any(layer.holds(name) for layer in (checked, quarantine) for name in inputs):
        # The input may be a previous run's output, which cannot be read while being overwritten.
        inputs = _materialize_all(spark, inputs)
    orphan_keys = _materialize_all(spark, _find_orphan_keys(inputs))
    bloom_filters = build_bloom_filters(
        {name: _candidate_hashes(inputs[name], name, orphan_keys) for name in inputs}
    )
    splits = map_concurrently(
        spark,
        lambda name: _split_valid_rows(
            inputs[name], name, orphan_keys, bloom_filters[name]
        ),
        inputs,
    )

    valid = checked.replace_all({name: df for name, (df, _) in splits.items()})
    quarantined = quarantine.replace_all({name: df for name, (_, df) in splits.items()})

    stored = {
        name: _with_outcome(valid[name], KEPT).unionByName(quarantined[name])
        for name in valid
    }
    reconciliation = warehouse.report("checked_layer").replace(
        "account", _build_reconciliation(stored)
    )
    if _reconciliation_totals(
        reconciliation
    ) != expected_totals or not _all_tables_valid(valid):
        raise ReconciliationError(
            "The checked tables and the quarantine do not match the input"
        )
    return reconciliation


def _materialize_all(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    return map_concurrently(
        spark, lambda name: materialize(tables[name], new_scratch_path(spark)), tables
    )


def _foreign_key_columns(table_name: str) -> list[str]:
    return [key for key, _, _ in FOREIGN_KEYS[table_name]]


def _find_orphan_keys(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """For each foreign key column, return the child values missing from the parent table."""

    def find_missing_values(key: str, parent: str) -> DataFrame:
        child_tables = {
            name: tables[name] for name in tables if key in _foreign_key_columns(name)
        }
        counts = key_counts({parent: tables[parent], **child_tables}, key)
        return (
            counts.filter(col(KEY_COLUMN).isNotNull() & (col(parent) == 0))
            .select(KEY_COLUMN)
            .toDF(key)
        )

    return {
        key: find_missing_values(key, parent) for key, parent in PARENT_TABLES.items()
    }


def _key_hash(key: str, orphan_keys: Mapping[str, DataFrame]) -> Column:
    # Equal values only produce the same hash if they have the same data type.
    return xxhash64(col(key).cast(orphan_keys[key].schema[key].dataType))


def _candidate_hashes(
    df: DataFrame, table_name: str, orphan_keys: Mapping[str, DataFrame]
) -> DataFrame:
    orphan_hashes = (
        orphan_keys[key].select(_key_hash(key, orphan_keys).alias(HASH_COLUMN))
        for key in _foreign_key_columns(table_name)
    )
    return union_all([find_duplicate_hashes(df), *orphan_hashes])


def _split_valid_rows(
    df: DataFrame,
    table_name: str,
    orphan_keys: Mapping[str, DataFrame],
    bloom_filter: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Split a table into valid rows and quarantine rows, the latter with their ``outcome``."""
    key_hashes = (
        _key_hash(key, orphan_keys) for key in _foreign_key_columns(table_name)
    )
    candidates, non_candidates = split_by_bloom_filter(
        df, bloom_filter, row_hash(df), *key_hashes
    )
    classified = materialize(
        _classify_candidates(candidates, df, table_name, orphan_keys),
        new_scratch_path(df.sparkSession),
    )
    valid_candidates = classified.filter(col("_outcome") == KEPT).drop(
        "_outcome", "_copies"
    )
    return non_candidates.union(valid_candidates), _build_quarantine_rows(classified)


def _classify_candidates(
    candidates: DataFrame,
    source_df: DataFrame,
    table_name: str,
    orphan_keys: Mapping[str, DataFrame],
) -> DataFrame:
    """Deduplicate candidates, adding their ``_copies`` count and first matching ``_outcome``."""
    df = _count_identical_rows(candidates)
    outcomes = []
    for key, _, outcome in FOREIGN_KEYS[table_name]:
        labeled_keys = orphan_keys[key].withColumn(f"_{outcome}", lit(outcome))
        df = lookup_join(
            df, labeled_keys, key, hot=find_hot_join_keys(source_df, labeled_keys, key)
        )
        outcomes.append(col(f"_{outcome}"))
    first_outcome = coalesce(*outcomes, lit(KEPT))
    return df.select(
        *map(column, source_df.columns), "_copies", first_outcome.alias("_outcome")
    )


def _count_identical_rows(df: DataFrame) -> DataFrame:
    return df.groupBy(*map(column, df.columns)).agg(count("*").alias("_copies"))


def _all_tables_valid(tables: Mapping[str, DataFrame]) -> bool:
    """Return whether the tables are free of duplicates and orphans."""
    duplicate_hashes = {name: find_duplicate_hashes(df) for name, df in tables.items()}
    checks = union_all(
        df.select(lit(name).alias("name"))
        for name, df in (duplicate_hashes | _find_orphan_keys(tables)).items()
    )
    flagged_names = {row.name for row in checks.distinct().collect()}

    def has_no_duplicates(name: str) -> bool:
        bloom_filter = build_bloom_filters({name: duplicate_hashes[name]})[name]
        candidates, _ = split_by_bloom_filter(
            tables[name], bloom_filter, row_hash(tables[name])
        )
        return _count_identical_rows(candidates).filter("_copies > 1").isEmpty()

    return flagged_names.isdisjoint(PARENT_TABLES) and all(
        map(has_no_duplicates, flagged_names)
    )


def _build_quarantine_rows(classified: DataFrame) -> DataFrame:
    extra_copies = classified.filter("_copies > 1").withColumn(
        "_copies", col("_copies") - 1
    )
    duplicates = _with_outcome(replicate_rows(extra_copies).drop("_copy"), COPY)
    orphans = classified.filter(col("_outcome") != KEPT).withColumn(
        "outcome", col("_outcome")
    )
    return duplicates.unionByName(orphans.drop("_copies")).drop("_outcome")


def _with_outcome(df: DataFrame, outcome: str) -> DataFrame:
    return df.withColumn("outcome", lit(outcome))


def _build_reconciliation(tables: Mapping[str, DataFrame]) -> DataFrame:
    def aggregate_by_outcome(name: str) -> DataFrame:
        amount = (
            sum_or_zero(AMOUNT_COLUMNS[name])
            if name in AMOUNT_COLUMNS
            else cast_amount(lit(None))
        )
        aggregations = count("*").alias("row_count"), amount.alias("amount")
        return tables[name].groupBy("outcome").agg(*aggregations)

    return union_with_label(
        "table_name", {name: aggregate_by_outcome(name) for name in tables}
    )


def _reconciliation_totals(reconciliation: DataFrame) -> set[tuple]:
    return set(
        reconciliation.groupBy("table_name").sum("row_count", "amount").collect()
    )
