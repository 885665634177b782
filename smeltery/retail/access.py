"""Row filter and column mask policies for Silver orders, and the corresponding access audits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.masking import mask_email, withhold
from smeltery.operators.policies import (
    Policy,
    Restriction,
    reader_profiles,
    visible_rows_by_profile,
)
from smeltery.operators.quality import one_of
from smeltery.sources.provenance import RESCUED_DATA

ENGINEERS = "data_engineers"
EAST_ANALYSTS = "us_east_analysts"
# The states of the eastern sales region.
EASTERN_STATES = ("NY", "NJ", "CT", "MA", "PA", "MD", "VA", "NC", "SC", "GA", "FL")

# The policies that can be attached to a table, by name.
POLICIES = {
    "eastern_states": Policy(
        filters=(
            Restriction(
                "customer_state",
                one_of(EASTERN_STATES),
                (ENGINEERS,),
                only_for=(EAST_ANALYSTS,),
            ),
        )
    ),
    # Values in the wrong column are rescued verbatim, so rescued data may also contain email addresses.
    "masked_emails": Policy(
        masks=(
            Restriction("customer_email", mask_email, (ENGINEERS,)),
            Restriction(RESCUED_DATA, withhold, (ENGINEERS,)),
        )
    ),
}
ORDER_POLICY = sum(POLICIES.values(), Policy())


def reader_visibility(orders: DataFrame, memberships: DataFrame) -> DataFrame:
    """Count the orders and distinct emails visible to each reader, and flag whether emails are unmasked."""
    visible_counts = (
        visible_rows_by_profile(orders, ORDER_POLICY, "customer_email")
        .groupBy("profile")
        .agg(
            F.count("*").alias("visible_orders"),
            F.count_distinct("customer_email").alias("distinct_emails"),
        )
    )
    return (
        reader_profiles(memberships, ORDER_POLICY)
        .join(visible_counts, "profile", "left")
        .withColumn("sees_clear_email", F.array_contains("profile", ENGINEERS))
        .select("reader_name", "sees_clear_email", "visible_orders", "distinct_emails")
        .fillna(0)
    )


def top_visible_states(
    orders: DataFrame, memberships: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each reader's `top_n` states by visible order count."""
    rank_window = Window.partitionBy("profile").orderBy(
        F.desc("orders"), F.asc_nulls_last("customer_state")
    )
    top_states = (
        visible_rows_by_profile(orders, ORDER_POLICY, "customer_state")
        .groupBy("profile", "customer_state")
        .agg(F.count("*").alias("orders"))
        .withColumn("row_no", F.row_number().over(rank_window))
        .filter(F.col("row_no") <= top_n)
    )
    readers = reader_profiles(memberships, ORDER_POLICY)
    return readers.join(top_states, "profile").select(
        "reader_name", "row_no", "customer_state", "orders"
    )
