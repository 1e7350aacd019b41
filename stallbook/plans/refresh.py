"""End-to-end pipeline from a raw delivery to the category revenue report."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stallbook.analytics.categories import category_revenue
from stallbook.plans.cleaning import write_checks, write_processed_layer
from stallbook.plans.modelling import build_star_schema
from stallbook.plans.staging import replace_staging
from stallbook.schemas import CORE_SCHEMAS
from stallbook.session import cached, map_concurrently
from stallbook.sources import files
from stallbook.sources.marketplace import Marketplace
from stallbook.sources.processed_csv import read_processed
from stallbook.sources.raw_csv import RawSource, read_delivery
from stallbook.sources.warehouse import Output, Warehouse

log = logging.getLogger(__name__)


def refresh_warehouse(
    spark: SparkSession,
    source: RawSource,
    output: Output = None,
    strict: bool = False,
    run_id: str | None = None,
    buckets: int = 0,
) -> DataFrame:
    """Rebuild the processed, staging and analytics layers, the quality checks and the report.

    Returns the report of units and revenue per category. Each step reads only what earlier steps
    have written and overwrites its own output, so an interrupted run is safe to restart. Pass the
    same ``run_id``, such as the delivery date, to skip completed steps. A table missing from the
    delivery keeps its staged rows. See ``replace_staging`` for ``buckets``.
    """
    warehouse = Warehouse.open(spark, output)
    staging = Marketplace.from_folder(spark, warehouse.path("staging"))
    report = warehouse.report("revenue")

    def process_delivery() -> None:
        delivery = read_delivery(spark, source)
        with cached(*(table.records for table in delivery.values())):
            write_processed_layer(warehouse, delivery, strict)

    def read_processed_table(name: str) -> DataFrame:
        return read_processed(
            spark, warehouse.path("processed", name), CORE_SCHEMAS[name]
        )

    def load_staging() -> None:
        delivered_tables = {
            row.table_name
            for row in warehouse.report("checks").read("account").collect()
        }
        layer = warehouse.staging()
        tables_to_load = [
            name
            for name in CORE_SCHEMAS
            if name in delivered_tables or not layer.holds(name)
        ]
        replace_staging(
            warehouse,
            map_concurrently(spark, read_processed_table, tables_to_load),
            buckets,
        )

    steps = {
        "processed": process_delivery,
        "staging": load_staging,
        "analytics": lambda: build_star_schema(spark, staging, warehouse),
        "checks": lambda: write_checks(warehouse, staging),
        "report": lambda: report.replace(
            "category_revenue", category_revenue(spark, staging)
        ),
    }
    _run_steps(warehouse, steps, run_id)
    return report.read("category_revenue")


def _run_steps(
    warehouse: Warehouse, steps: dict[str, Callable[[], object]], run_id: str | None
) -> None:
    """Run the pending steps in order. A different or missing ``run_id`` resets saved progress."""
    path = warehouse.path("_progress.json")
    progress = files.read_json_state(warehouse.spark, path)
    if run_id is None or progress is None or progress["run_id"] != run_id:
        progress = {"run_id": run_id, "finished": []}
        files.write_json_state(warehouse.spark, path, progress)
    for name, step in steps.items():
        if name in progress["finished"]:
            log.info("Run %s has already finished step %s", run_id, name)
            continue
        log.info("Starting step %s", name)
        step()
        progress["finished"].append(name)
        files.write_json_state(warehouse.spark, path, progress)
