"""Bronze-to-Silver order transformations: type casting, validation, deduplication and business columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.conversion import finite_or_null
from smeltery.functions.dates import utc_day
from smeltery.functions.labels import label_by_membership, label_by_threshold
from smeltery.operators import quality
from smeltery.operators.dedup import keep_latest
from smeltery.operators.quality import Rule, one_of, positive, present
from smeltery.operators.shaping import prevent_filter_pushdown, conform_to_schema
from smeltery.retail.formats import KNOWN_CODES, ORDER, ORDER_WITH_DISCOUNT_SCHEMA
from smeltery.sources.provenance import INGESTED_AT

# Minimum order amount for each revenue band above LOW.
REVENUE_BANDS = {"HIGH": 500, "MEDIUM": 100}
# The channels in each group other than RETAIL.
CHANNEL_GROUPS = {"DIGITAL": ("web", "mobile_app"), "MARKETPLACE": ("marketplace",)}
FULFILLED_STATUSES = ("completed", "shipped")

ORDER_KEY = ("order_id",)
ORDER_RULES = (
    Rule("valid_order_id", "order_id", present),
    Rule("valid_customer", "customer_id", present),
    Rule("valid_order_date", "order_date", present),
    Rule("positive_amount", "total_amount", positive),
    Rule("positive_quantity", "quantity", positive),
    Rule("known_status", "status", one_of(KNOWN_CODES["status"]), "warn"),
    Rule("known_channel", "channel", one_of(KNOWN_CODES["channel"]), "warn"),
)

_CAST_COLUMNS = ("quantity", "unit_price", "total_amount", "order_date")
# The Bronze columns covered by each type of data quality check.
_NULL_CHECK_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "total_amount",
    "order_date",
)
_SIGN_CHECK_COLUMNS = ("quantity", "unit_price")
_CODE_CHECK_COLUMNS = ("status", "payment_type", "channel")


def typed_orders(bronze: DataFrame, *, strict: bool = False) -> DataFrame:
    """Cast the numeric and timestamp columns of every Bronze row. Accepts string or already typed columns."""
    finite_doubles = {
        name: finite_or_null(F.col(name))
        for name, dtype in bronze.dtypes
        if dtype == "double" and name in _CAST_COLUMNS
    }
    return conform_to_schema(
        bronze.withColumns(finite_doubles), ORDER_WITH_DISCOUNT_SCHEMA, strict=strict
    )


def with_business_columns(orders: DataFrame) -> DataFrame:
    """Add reporting labels and calendar columns to typed orders."""
    day = utc_day("order_date")
    return orders.withColumns(
        {
            "revenue_band": label_by_threshold(
                F.col("total_amount"), REVENUE_BANDS, otherwise="LOW"
            ),
            "is_fulfilled": F.col("status").isin(*FULFILLED_STATUSES),
            "channel_group": label_by_membership(
                F.col("channel"), CHANNEL_GROUPS, otherwise="RETAIL"
            ),
            "order_year": F.year(day),
            "order_month": F.month(day),
            "order_quarter": F.quarter(day),
        }
    )


def valid_orders(bronze: DataFrame) -> DataFrame:
    """Return the typed rows that pass the drop rules, including duplicates."""
    return _prepare_for_validation(bronze).filter(quality.is_valid(ORDER_RULES))


def clean_orders(bronze: DataFrame, through: str | None = None) -> DataFrame:
    """Build Silver orders by keeping the most recently ingested valid row per order and adding business columns.

    Validation runs before deduplication, so an invalid resend never replaces a valid row.

    `through` prunes the columns after the named one so they are neither read nor shuffled. Those
    columns only break ties between rows that match on all earlier columns.
    """
    valid_df = valid_orders(bronze)
    if through:
        valid_df = valid_df.select(
            *ORDER.names[: ORDER.names.index(through) + 1], INGESTED_AT
        )
    return with_business_columns(keep_latest(valid_df, ORDER_KEY, [INGESTED_AT]))


def clean_sales(bronze: DataFrame) -> DataFrame:
    """Return `clean_orders` without the contact details, which reports do not need."""
    return clean_orders(bronze, through="channel")


def get_rejected_orders(bronze: DataFrame) -> DataFrame:
    """Return the rows dropped by validation, with their raw values and the violated rule names in `failed_rules`."""
    return (
        typed_orders(bronze.withColumn("_raw", F.struct("*")))
        .filter(~quality.is_valid(ORDER_RULES).eqNullSafe(True))
        .select("_raw.*", quality.failed_rules(ORDER_RULES).alias("failed_rules"))
    )


def compute_quality_metrics(bronze: DataFrame) -> DataFrame:
    """Count the violations of each Bronze data quality check.

    Unparseable strings are neither null nor numeric, so they are not violations. Missing columns are treated as null.
    """
    fields_to_conform = [
        field
        for field in ORDER
        if field.name in _SIGN_CHECK_COLUMNS or field.name not in bronze.columns
    ]
    checks = [
        *(Rule(f"not_null:{name}", name, present) for name in _NULL_CHECK_COLUMNS),
        *(Rule(f"positive:{name}", name, positive) for name in _SIGN_CHECK_COLUMNS),
        *(
            Rule(f"accepted_values:{name}", name, one_of(KNOWN_CODES[name]))
            for name in _CODE_CHECK_COLUMNS
        ),
    ]
    return quality.count_violations(
        conform_to_schema(bronze, fields_to_conform), checks
    )


def detect_null_rate_spikes(
    bronze: DataFrame, margin: float = 0.1, min_rows: int = 3
) -> DataFrame:
    """Find loads where a column's null rate is far above its baseline. Totals across all loads hide these spikes."""
    return quality.detect_null_spikes(
        bronze, INGESTED_AT, ORDER.names, margin, min_rows
    )


def count_load_outcomes(bronze: DataFrame, late_after_hours: int = 48) -> DataFrame:
    """Count the invalid, kept and superseded rows in each load, and the valid rows that arrived late."""
    typed_df = _prepare_for_validation(bronze)
    is_valid = quality.is_valid(ORDER_RULES)
    is_late = (
        F.unix_micros(INGESTED_AT) - F.unix_micros("order_date")
        > late_after_hours * 3600 * 10**6
    )
    load_counts = typed_df.groupBy(INGESTED_AT).agg(
        F.count("*").alias("rows_in"),
        F.count_if(is_valid).alias("rows_valid"),
        F.count_if(is_valid & is_late).alias("rows_late"),
    )
    # Only each order's latest load matters here, not which row survives deduplication.
    deduplicated_counts = (
        typed_df.filter(is_valid)
        .groupBy(*ORDER_KEY)
        .agg(F.max(INGESTED_AT).alias(INGESTED_AT))
        .groupBy(INGESTED_AT)
        .agg(F.count("*").alias("rows_kept"))
    )
    return (
        load_counts.join(deduplicated_counts, INGESTED_AT, "left")
        .fillna({"rows_kept": 0})
        .selectExpr(
            INGESTED_AT,
            "rows_in",
            "rows_in - rows_valid AS rows_invalid",
            "rows_kept",
            "rows_valid - rows_kept AS rows_superseded",
            "rows_late",
        )
    )


def _prepare_for_validation(bronze: DataFrame) -> DataFrame:
    return prevent_filter_pushdown(
        typed_orders(bronze),
        [rule.column for rule in ORDER_RULES if rule.column in _CAST_COLUMNS],
    )
