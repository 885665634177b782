"""Synthetic retail data generator for end-to-end job tests.

Each value is derived from a hash of the seed, field name and row ID, so rows can be generated in
parallel and are deterministic across runs and executor counts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.execution import run_in_parallel
from smeltery.functions.dates import utc_day
from smeltery.functions.labels import label_by_threshold
from smeltery.jobs.names import Sources
from smeltery.retail.formats import (
    KNOWN_CODES,
    ORDER,
    ORDER_SEPARATOR,
    ORDER_WITH_DISCOUNT_SCHEMA,
)

# Word lists for generating synthetic names and locations.
_CATEGORIES = ("Bath", "Garden", "Kitchen", "Lighting", "Luggage", "Workshop")
_MATERIALS = ("Birch", "Brass", "Canvas", "Clay", "Linen", "Slate", "Wicker")
_ARTICLES = ("Basket", "Bowl", "Caddy", "Hook", "Rack", "Stand", "Tray")
_TOWNS = ("Ashmere", "Brindlewick", "Corvale", "Dunhollow", "Elmstow", "Farrowgate")
_STATES = ("CA", "FL", "IL", "MA", "NY", "OH", "TX", "WA")
_COUNTRIES = ("BR", "CA", "DE", "IN", "JP", "US")

# Possible values for each categorical clickstream field.
_EVENT_CODES = {
    "event_type": KNOWN_CODES["event_type"],
    "platform": ("web", "ios_app", "android_app"),
    "device_type": ("mobile", "desktop", "tablet"),
    "browser": ("Chrome", "Safari", "Firefox", "Edge"),
    "referrer": ("direct", "newsletter", "search_ad", "social", None),
}
_EVENTS_PER_SESSION = 8
# Inclusive lower bounds that map a uniform integer in [1, 100] to a CDC operation. Lower values are inserts.
_OPERATION_THRESHOLDS = {"DELETE": 86, "UPDATE": 51}
_MILLIS_PER_CHANGE = 5_000


@dataclass(frozen=True)
class SampleShop:
    """Generate retail data for the given number of `products` and `customers`. Rows are requested by ID range."""

    spark: SparkSession
    seed: int = 0
    products: int = 200
    customers: int = 5_000

    def orders(
        self,
        row_ids: range,
        start: datetime,
        days: int = 90,
        *,
        with_discount: bool = False,
    ) -> DataFrame:
        """Generate valid orders placed within `days` of `start` and priced within 15% of the list price."""
        customer_key = self._draw("customer", 1, self.customers)
        product_cols = self._product()
        quantity = self._draw("quantity", 1, 5).cast("int")
        unit_price_cents = F.round(
            product_cols["price"] * self._draw("markup", 85, 115)
        )
        orders_df = self._rows(row_ids).withColumns(
            {
                "order_id": _order_id(F.col("id")),
                "customer_id": _customer_id(customer_key),
                **product_cols,
                "quantity": quantity,
                "unit_price": unit_price_cents / 100,
                "total_amount": unit_price_cents * quantity / 100,
                "order_date": F.timestamp_seconds(self._second_within(start, days)),
                **{
                    name: self._pick(name, KNOWN_CODES[name])
                    for name in ("status", "payment_type", "channel")
                },
                "customer_email": F.format_string("buyer%d@shop.example", customer_key),
                "customer_city": self._pick("town", _TOWNS, customer_key),
                "customer_state": self._pick("state", _STATES, customer_key),
                "discount_pct": (5 * self._draw("discount", 0, 4)).cast("int"),
            }
        )
        return orders_df.select(
            (ORDER_WITH_DISCOUNT_SCHEMA if with_discount else ORDER).names
        )

    def events(self, row_ids: range, start: datetime, days: int = 30) -> DataFrame:
        """Generate nested clickstream events. Consecutive row IDs form sessions of events one second apart."""
        session_key = F.expr(f"id div {_EVENTS_PER_SESSION}")
        user_key = self._draw("visitor", 1, 2 * self.customers, session_key)
        epoch_seconds = (
            self._second_within(start, days, session_key)
            + F.col("id") % _EVENTS_PER_SESSION
        )

        def pick_code(name: str, key: Column | str = "id") -> Column:
            return self._pick(name, _EVENT_CODES[name], key)

        user = _struct(
            user_id=F.format_string("USR%09d", user_key),
            session_id=F.hex(F.xxhash64(F.lit(self.seed), session_key)),
            device_type=pick_code("device_type", session_key),
            browser=pick_code("browser", user_key),
            country=self._pick("country", _COUNTRIES, user_key),
            city=self._pick("town", _TOWNS, user_key),
        )
        event = _struct(
            event_id=F.format_string("EVT%012d", "id"),
            event_type=pick_code("event_type"),
            event_time=F.timestamp_seconds(epoch_seconds),
            platform=pick_code("platform", session_key),
            user=user,
            product=_struct(
                **self._product(), in_stock=self._draw("in_stock", 1, 4) > 1
            ),
            search_query=F.when(
                pick_code("event_type") == "search",
                F.lower(self._pick("search", _ARTICLES)),
            ),
            referrer=pick_code("referrer", session_key),
        )
        return self._rows(row_ids).select(F.inline(F.array(event)))

    def catalog(self, as_of: datetime) -> DataFrame:
        """Generate one to three supplier offers per product, last updated in the 180 days before `as_of`."""
        offer_numbers = F.sequence(F.lit(1), self._draw("suppliers", 1, 3))
        offers_df = self._rows(range(1, self.products + 1)).withColumn(
            "offer", F.explode(offer_numbers)
        )
        offer_key = F.struct("id", "offer")
        product_cols = self._product(F.col("id"))
        supplier_key = self._draw("supplier", 0, 299) * 3 + F.col("offer")
        base_price = product_cols.pop("price")
        offer = _struct(
            **product_cols,
            base_price=base_price,
            supplier_id=F.format_string("SUP%04d", supplier_key),
            supplier_name=F.concat(
                self._pick("town", _TOWNS, supplier_key), F.lit(" Trading")
            ),
            warehouse_qty=self._draw("stock", 0, 500, offer_key),
            reorder_point=self._draw("reorder", 20, 100, offer_key),
            lead_days=self._draw("lead", 3, 30, offer_key),
            is_active=self._draw("active", 1, 4, offer_key) > 1,
            last_updated=utc_day(
                F.timestamp_seconds(self._second_within(as_of, -180, offer_key))
            ).cast("string"),
            weight_kg=self._draw("weight", 10, 1000) / 100,
            country_origin=self._pick("country", _COUNTRIES, supplier_key),
        )
        return offers_df.select(F.inline(F.array(offer)))

    def changes(
        self, row_ids: range, start: datetime, orders: int = 2_000
    ) -> DataFrame:
        """Generate CDC envelopes for the first `orders` orders. Commit times increase with row ID, from `start` at 0.

        Operations are sampled independently, so an update or delete may precede the corresponding insert.
        """
        operation = label_by_threshold(
            self._draw("operation", 1, 100), _OPERATION_THRESHOLDS, otherwise="INSERT"
        )
        base_ts_ms = F.unix_millis(F.lit(start)) + F.col("id") * _MILLIS_PER_CHANGE
        commit_ts_ms = base_ts_ms + self._draw("jitter", 0, _MILLIS_PER_CHANGE - 1)
        order_key = self._draw("order", 0, orders - 1)

        def build_row_image(image_type: str) -> Column:
            return _struct(
                order_id=_order_id(order_key),
                customer_id=_customer_id(
                    self._draw("customer", 1, self.customers, order_key)
                ),
                status=self._pick(f"{image_type} status", KNOWN_CODES["status"]),
                total_amount=self._draw(f"{image_type} amount", 1_000, 50_000) / 100,
                updated_at=F.timestamp_millis(commit_ts_ms),
            )

        envelope = _struct(
            op=operation,
            ts_ms=commit_ts_ms,
            before=F.when(operation != "INSERT", build_row_image("before")),
            after=F.when(operation != "DELETE", build_row_image("after")),
            source=_struct(
                db=F.lit("sample_shop"), schema=F.lit("sales"), table=F.lit("orders")
            ),
        )
        return self._rows(row_ids).select(F.inline(F.array(envelope)))

    def _rows(self, row_ids: range) -> DataFrame:
        return self.spark.range(row_ids.start, row_ids.stop, row_ids.step)

    def _draw(
        self, field: str, low: int, high: int, key: Column | str = "id"
    ) -> Column:
        """Return a pseudorandom integer in [`low`, `high`] that depends only on the seed, `field` and `key`."""
        return (
            F.pmod(
                F.xxhash64(F.lit(self.seed), F.lit(field), key), F.lit(high - low + 1)
            )
            + low
        )

    def _pick(
        self, field: str, choices: Sequence[str | None], key: Column | str = "id"
    ) -> Column:
        return F.get(
            F.lit(list(choices)),
            self._draw(field, 0, len(choices) - 1, key).cast("int"),
        )

    def _second_within(
        self, start: datetime, days: int, key: Column | str = "id"
    ) -> Column:
        start_offset, end_offset = sorted((0, days * 86_400))
        return F.unix_seconds(F.lit(start)) + self._draw(
            "second", start_offset, end_offset - 1, key
        )

    def _product(self, key: Column | None = None) -> dict[str, Column]:
        """Return the columns for product `key` (sampled if None), consistent across orders, events and the catalog."""
        key = self._draw("product", 1, self.products) if key is None else key
        name_parts = self._pick("material", _MATERIALS, key), self._pick(
            "article", _ARTICLES, key
        )
        return {
            "product_id": F.format_string("P%07d", key),
            "product_name": F.concat_ws(" ", *name_parts),
            "category": self._pick("category", _CATEGORIES, key),
            "price": (self._draw("price", 5, 200, key) * 100 - 1) / 100,
        }


def _order_id(key: Column) -> Column:
    return F.format_string("ORD%012d", key)


def _customer_id(key: Column) -> Column:
    return F.format_string("CUST%09d", key)


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def write_delivery(
    shop: SampleShop, sources: Sources, batch_id: int, n_rows: int
) -> None:
    """Write a quarterly batch of `n_rows` orders, events and CDC records each, plus the catalog. Batch 3 adds `discount_pct` to orders."""
    base_date = datetime(2025, 1, 1, tzinfo=timezone.utc)
    row_ids = range((batch_id - 1) * n_rows, batch_id * n_rows)
    start = base_date + timedelta(days=90 * (batch_id - 1))
    batch_dir = f"delivery-{batch_id}"
    orders_df = shop.orders(row_ids, start, 90, with_discount=batch_id == 3)
    events_df = shop.events(row_ids, start, 90)
    run_in_parallel(
        shop.spark,
        lambda: orders_df.write.csv(
            f"{sources.orders}/{batch_dir}", sep=ORDER_SEPARATOR, header=True
        ),
        lambda: events_df.write.json(f"{sources.events}/{batch_dir}"),
        lambda: shop.changes(row_ids, base_date, orders=n_rows // 2).write.json(
            f"{sources.changes}/{batch_dir}"
        ),
        lambda: shop.catalog(base_date).write.parquet(sources.catalog, "ignore"),
    )
