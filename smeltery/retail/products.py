"""Product dimension and reports on product sales and inventory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.execution import settle
from smeltery.functions.dates import period_start, utc_day, utc_midnight
from smeltery.functions.exact import ratio, total
from smeltery.operators.dedup import keep_latest
from smeltery.operators.joins import Lookup
from smeltery.operators.ranking import with_rank
from smeltery.operators.shaping import union_by_name
from smeltery.retail.events import CART, VIEW
from smeltery.retail.revenue import QUARTER, build_aggregates

PRODUCT = ("product_id", "product_name", "category")
PRODUCT_QUARTER_KEY = (*PRODUCT, *QUARTER)
_PEERS = ("category", *QUARTER)
_RANK = "rank_in_category"


def build_product_dimension(catalog: DataFrame) -> DataFrame:
    """Build the Silver product dimension by aggregating each product's active offers.

    Offers with different names, categories or prices produce multiple rows, so use `aggregate_stock_levels` for joins.
    """
    supply_aggregates = {
        "warehouse_qty": F.sum("warehouse_qty"),
        "active_suppliers": F.count_distinct("supplier_id"),
        "min_lead_days": F.min("lead_days"),
    }
    grouped_offers = catalog.filter(F.col("is_active")).groupBy(*PRODUCT, "base_price")
    return grouped_offers.agg(
        *(aggregate.alias(name) for name, aggregate in supply_aggregates.items())
    )


def get_latest_offers(catalog: DataFrame) -> DataFrame:
    """Return the most recently updated offer for each product and supplier."""
    return keep_latest(catalog, ["product_id", "supplier_id"], ["last_updated"])


def aggregate_stock_levels(products: DataFrame) -> DataFrame:
    """Aggregate the dimension to exactly one row per `product_id`, with `current_stock` and `min_lead_days`."""
    return products.groupBy("product_id").agg(
        F.sum("warehouse_qty").alias("current_stock"),
        F.min("min_lead_days").alias("min_lead_days"),
    )


def aggregate_quarterly_sales(orders: DataFrame) -> DataFrame:
    """Aggregate orders, units and revenue by product and quarter, using the product attributes on the orders."""
    return orders.groupBy(*PRODUCT_QUARTER_KEY).agg(
        *build_aggregates(orders="orders", units="units", revenue="revenue")
    )


def product_rank(orders: DataFrame) -> DataFrame:
    """Return quarterly units and revenue per product, ranked by revenue within each category."""
    return with_rank(
        settle(aggregate_quarterly_sales(orders).drop("orders")),
        _PEERS,
        "revenue",
        _RANK,
    )


def product_performance(
    orders: DataFrame,
    products: DataFrame,
    top: int | None = None,
    other_quarters: DataFrame | None = None,
) -> DataFrame:
    """Return quarterly sales per product with current stock, category rank and share of category revenue.

    `top` limits the output to the top N ranks; shares are still relative to the whole category. Stock is joined
    after aggregating to one row per product and quarter, so best sellers do not skew the join.

    `other_quarters` holds previous results for quarters not covered by `orders`. Only their stock is refreshed.
    """
    sales = settle(aggregate_quarterly_sales(orders))
    ranked = with_rank(sales, _PEERS, "revenue", _RANK)
    if top is not None:
        ranked = ranked.filter(F.col(_RANK) <= top)
    category_totals = sales.groupBy(*_PEERS).agg(
        total("revenue").alias("category_revenue")
    )
    share = ratio("revenue", "category_revenue", 4).alias("category_share")
    metrics = (
        Lookup(category_totals, _PEERS)
        .attach(ranked)
        .select(*sales.columns, _RANK, share)
    )
    if other_quarters is not None:
        metrics = union_by_name([metrics, other_quarters.select(metrics.columns)])
    metrics_with_stock = metrics.join(
        aggregate_stock_levels(products), "product_id", "left"
    )
    return metrics_with_stock.select(
        *sales.columns, "current_stock", _RANK, "category_share"
    )


def stock_cover(orders: DataFrame, products: DataFrame, days: int = 30) -> DataFrame:
    """Compute days of stock cover per product from fulfilled demand over the `days` days up to the latest order.

    `needs_reorder` is true if stock is unknown or will run out within the shortest supplier lead time.
    """
    window_start = orders.agg(
        utc_midnight(F.date_sub(utc_day(F.max("order_date")), days - 1))
    ).scalar()
    demand = (
        orders.filter(
            F.col("is_fulfilled")
            & F.col("product_id").isNotNull()
            & (F.col("order_date") >= window_start)
        )
        .groupBy("product_id")
        .agg(*build_aggregates(units_sold="units"))
    )
    return (
        demand.join(aggregate_stock_levels(products), "product_id", "left")
        .withColumn(
            "days_of_cover", F.col("current_stock") * float(days) / F.col("units_sold")
        )
        .withColumn(
            "needs_reorder",
            F.expr("current_stock IS NULL OR (days_of_cover < min_lead_days) IS TRUE"),
        )
    )


def product_conversion(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Return monthly page views, cart additions, orders and revenue per product.

    The two inputs are unioned and aggregated once to avoid a join.
    """

    def select_with_month(df: DataFrame, time_col: str, value_col: str) -> DataFrame:
        return df.select(
            "product_id",
            period_start(utc_day(time_col), "month").alias("month_start"),
            value_col,
        )

    return (
        union_by_name(
            [
                select_with_month(events, "event_time", "event_type"),
                select_with_month(orders, "order_date", "total_amount"),
            ]
        )
        .filter(F.col("product_id").isNotNull())
        .groupBy("product_id", "month_start")
        .agg(
            F.count_if(F.col("event_type") == VIEW).alias("page_views"),
            F.count_if(F.col("event_type") == CART).alias("cart_adds"),
            F.count("total_amount").alias("orders"),
            F.coalesce(total("total_amount"), F.lit(0.0)).alias("revenue"),
        )
        .withColumn("orders_per_view", ratio("orders", "page_views", 4))
    )
