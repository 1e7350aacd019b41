"""Month, state and category filters shared by all dashboard pages."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass, fields, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from stallbook.model.dimensions import ENGLISH_CATEGORY_COL, translate
from stallbook.model.orders import ORDER_FACTS_TABLE, order_facts
from stallbook.operators.joins import lookup_join
from stallbook.sources.marketplace import Marketplace


@dataclass(frozen=True)
class Slicers:
    """Filters on purchase month (``yyyy-MM``), customer state and English category name.

    An order must match one value of every slicer that is set; an empty slicer applies no filter.
    An order matches a category if any of its items does, and is then counted once, in full.
    """

    months: Sequence[str] = ()
    states: Sequence[str] = ()
    categories: Sequence[str] = ()

    def __post_init__(self) -> None:
        for slicer in fields(self):
            if isinstance(getattr(self, slicer.name), str):
                raise TypeError(
                    f"{slicer.name} takes a list of values, not a single text"
                )

    @property
    def month_starts(self) -> list[datetime.date]:
        """The first day of each selected month, in ascending order."""
        return sorted(
            {datetime.datetime.strptime(month, "%Y-%m").date() for month in self.months}
        )

    @property
    def any_set(self) -> bool:
        """Whether at least one slicer is set."""
        return bool(self.months or self.states or self.categories)

    def selects_month(self, month_start: Column) -> Column:
        """Return a predicate for whether the month starting on ``month_start`` is selected."""
        return month_start.isin(self.month_starts) if self.months else lit(True)

    def with_previous_months(self) -> Slicers:
        """Return a copy that also selects the month before each selected month."""
        previous_month_ends = (
            start - datetime.timedelta(days=1) for start in self.month_starts
        )
        return replace(
            self,
            months=(
                *self.months,
                *(day.isoformat()[:7] for day in previous_month_ends),
            ),
        )


NO_SLICERS = Slicers()


def apply_slicers(market: Marketplace, slicers: Slicers, *columns: str) -> DataFrame:
    """Filter order facts by the slicers and select ``columns``, returning one row per order."""
    required_cols = ["order_id", *columns]
    state_filter = lit(True)
    if slicers.states:
        required_cols.append("customer_state")
        state_filter = col("customer_state").isin(*slicers.states)
        if market.provided(ORDER_FACTS_TABLE) is None:
            # Filter early: Spark cannot push this predicate down past customer deduplication.
            market = market.with_tables(
                customers=market["customers"].filter(state_filter)
            )
    orders_df = order_facts(
        market, list(dict.fromkeys(required_cols)), slicers.month_starts
    ).filter(state_filter)
    if slicers.categories:
        orders_df = orders_df.join(
            get_order_ids_in_categories(market, slicers.categories),
            "order_id",
            "left_semi",
        )
    return orders_df.select(*columns)


def get_order_ids_in_categories(
    market: Marketplace, categories: Sequence[str]
) -> DataFrame:
    """Return the distinct IDs of orders with an item in any of the given categories."""
    products_df = translate(market, market["products"])
    product_ids_df = products_df.filter(
        col(ENGLISH_CATEGORY_COL).isin(*categories)
    ).select("product_id")
    items_df = lookup_join(
        market["order_items"], product_ids_df.distinct(), "product_id", "left_semi"
    )
    return items_df.select("order_id").distinct()
