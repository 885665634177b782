"""Models of customer behaviour, trained with MLlib on all customers."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.execution import materialize_with_metric
from smeltery.functions.dates import utc_day
from smeltery.retail.customers import compute_rfm_metrics

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_CONSTANT_FEATURE_TOLERANCE = 1e-12


def customer_clusters(
    orders: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster customers with k-means on standardised recency, log frequency and log spend.

    Clusters are numbered from least to most valuable, so a `cluster_id` keeps its meaning
    across runs.
    """
    customers = compute_rfm_metrics(orders).select(
        "customer_id", "recency_days", "frequency", "monetary"
    )
    features = [-F.col("recency_days"), F.log("frequency"), F.log1p("monetary")]
    means, stddevs = customers.agg(
        F.array(*map(F.avg, features)), F.array(*map(F.stddev_pop, features))
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, mean, stddev in zip(features, means, stddevs)
        if (stddev or 0) > _CONSTANT_FEATURE_TOLERANCE
    ]
    if not scaled_features:
        return customers.withColumn("cluster_id", F.lit(0))

    features_df = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=0.005).fit(features_df)
    centroid_scores = [centroid.sum() for centroid in model.clusterCenters()]
    ranked_clusters = sorted(
        range(len(centroid_scores)), key=centroid_scores.__getitem__
    )
    cluster_id = (
        F.array_position(F.lit(ranked_clusters), F.col("prediction")) - 1
    ).cast("int")
    return model.transform(features_df).select(
        *customers.columns, cluster_id.alias("cluster_id")
    )


def repeat_purchase_model(
    orders: DataFrame, cutoff: datetime, horizon: timedelta = timedelta(days=90)
) -> DataFrame:
    """Predict the probability of a fulfilled order within `horizon` for each customer known at `cutoff`.

    A logistic regression is trained on features as of `cutoff - horizon`, the latest time whose labels
    are fully observed at the cutoff. Orders from the cutoff onwards only populate `bought_again`, the
    ground truth for evaluating the predictions.
    """
    order_date = F.col("order_date")
    training_cutoff = cutoff - horizon
    in_training_set = F.col("known_at_rehearsal")
    is_positive = F.col("label") == 1
    customers, (num_examples, num_positives) = materialize_with_metric(
        orders.filter(F.col("is_fulfilled") & (order_date < cutoff + horizon))
        .groupBy("customer_id")
        .agg(
            F.count_if(order_date < cutoff).alias("frequency"),
            _recency_days(cutoff).alias("recency_days"),
            F.bool_or(order_date >= cutoff).alias("bought_again"),
            _aggregate_features(cutoff, horizon).alias("at_cutoff"),
            _aggregate_features(training_cutoff, horizon).alias("at_rehearsal"),
            F.bool_or(order_date < training_cutoff).alias("known_at_rehearsal"),
            F.bool_or((order_date >= training_cutoff) & (order_date < cutoff))
            .cast("double")
            .alias("label"),
        )
        .filter("frequency > 0"),
        F.array(F.count_if(in_training_set), F.count_if(in_training_set & is_positive)),
    )

    if 0 < num_positives < num_examples:
        training_df = customers.filter(in_training_set).select(
            array_to_vector("at_rehearsal").alias("features"), "label"
        )
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training_df)
        terms = (
            F.col("at_cutoff")[index] * float(weight)
            for index, weight in enumerate(model.coefficients)
        )
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    else:
        probability = F.lit((num_positives + 1) / (num_examples + 2))
    repeat_probability = F.round(probability, 6).alias("repeat_probability")
    return customers.select(
        "customer_id", "frequency", "recency_days", repeat_probability, "bought_again"
    )


def _recency_days(as_of: datetime) -> Column:
    order_date = F.col("order_date")
    return F.datediff(
        utc_day(F.lit(as_of)), utc_day(F.max(F.when(order_date < as_of, order_date)))
    )


def _aggregate_features(as_of: datetime, horizon: timedelta) -> Column:
    """Aggregate point-in-time features at `as_of`. Fixed lookback windows keep them comparable across cutoffs."""
    order_date = F.col("order_date")
    order_counts = [
        F.count_if((order_date >= as_of - horizon * periods) & (order_date < as_of))
        for periods in (1, 3)
    ]
    return F.array(*map(F.log1p, [_recency_days(as_of), *order_counts]))
