"""Event types, count aggregations and sort orders for the view, cart and purchase funnel."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values of event_type. Matching is exact and case-sensitive, so "View" does not count as a view.
VIEW = "view"
CART = "cart"
PURCHASE = "purchase"
REMOVAL = "remove_from_cart"
WISHLIST = "wishlist"

STAGES = (VIEW, CART, PURCHASE)
COUNT_COLUMNS = ("view_count", "cart_count", "purchase_count")


def is_event_type(*event_types: str) -> Column:
    """Return whether the event has one of the given types."""
    return F.col("event_type").isin(*event_types)


def event_time_if_type(*event_types: str) -> Column:
    """Return ``event_time`` if the event has one of the given types, otherwise null."""
    return F.when(is_event_type(*event_types), F.col("event_time"))


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null, in a form that supports Parquet predicate pushdown."""
    condition = F.col(columns[0]).isNotNull()
    for column in columns[1:]:
        condition &= F.col(column).isNotNull()
    return condition


def stage_counts() -> list[Column]:
    """Return aggregate expressions that count views, carts and purchases per group."""
    return [
        F.count_if(is_event_type(stage)).alias(name)
        for stage, name in zip(STAGES, COUNT_COLUMNS)
    ]


def stage_sums() -> list[Column]:
    """Return aggregate expressions that sum the ``stage_counts`` columns, defaulting to 0."""
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in COUNT_COLUMNS]


def ranking_order(*measures: str, then: str) -> list[Column]:
    """Sort by each measure descending, breaking ties by the ``then`` column ascending with nulls last."""
    return [*map(F.desc, measures), F.asc_nulls_last(then)]


def funnel_order(id_column: str) -> list[Column]:
    """Sort by view, cart and purchase counts descending, breaking ties by ascending ID."""
    return ranking_order(*COUNT_COLUMNS, then=id_column)
