"""Best-seller rankings and market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.measures import is_type, revenue, units
from eventlake.functions.time import date_of
from eventlake.operators.cooccurrence import find_frequent_pairs
from eventlake.operators.ranking import top_n_per_key
from eventlake.runtime import materialise


def _sales(silver: DataFrame) -> DataFrame:
    return silver.filter(is_type("order_paid") & F.isnotnull("product_id"))


def best_sellers(silver: DataFrame, count: int = 10) -> DataFrame:
    """Return each day's top ``count`` products by revenue, breaking ties by lowest product id."""
    daily_sales = (
        _sales(silver)
        .groupBy(date_of("event_time").alias("event_date"), "product_id")
        .agg(
            F.count("*").alias("paid_event_count"),
            F.sum(units()).alias("units"),
            revenue().alias("gross_revenue"),
        )
    )
    top_products = top_n_per_key(
        daily_sales, ["event_date"], [F.desc("gross_revenue"), "product_id"], count
    )
    return top_products.select(
        "event_date",
        "place",
        "product_id",
        "paid_event_count",
        "units",
        "gross_revenue",
    )


def bought_together(silver: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two paid orders. A ``lift`` of 1 indicates independence."""
    basket_items = materialise(
        _sales(silver)
        .select(F.col("order_id").alias("basket"), F.col("product_id").alias("item"))
        .dropna()
        .distinct()
    )
    n_orders = basket_items.select("basket").distinct().count()
    return find_frequent_pairs(basket_items).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("together").alias("pair_orders"),
        F.col("baskets_a").alias("orders_a"),
        F.col("baskets_b").alias("orders_b"),
        (
            F.col("together")
            * float(n_orders)
            / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
        ).alias("lift"),
    )
