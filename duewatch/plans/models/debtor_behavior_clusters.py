"""Cluster customers by payment behavior so that terms and reminders can be set per cluster."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.config import DEFAULTS, Settings
from duewatch.operators.books import invoice_payments
from duewatch.plans.inputs import Inputs
from duewatch.sources.workspace import materialize_with_metrics


def cluster_debtors_by_behavior(
    ledger: DataFrame,
    settlements: DataFrame,
    num_clusters: int = 5,
    min_payments: int = 3,
) -> DataFrame:
    """Return four features and a k-means `cluster_id` per customer with at least `min_payments`.

    Clusters are numbered in ascending order of mean payment delay.
    """
    features = {
        "mean_delay": F.avg("delay"),
        "delay_spread": F.stddev_pop("delay"),
        "late_share": F.avg((F.col("delay") > 0).cast("int")),
        "log_paid": F.log(F.sum("amount")),
    }
    customers, stats = materialize_with_metrics(
        invoice_payments(ledger, settlements)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("payments"),
            *(expr.alias(name) for name, expr in features.items())
        )
        .filter(F.col("payments") >= min_payments)
        .drop("payments")
        .sortWithinPartitions("customer_id"),
        count=F.count("*"),
        means=F.array(*map(F.avg, features)),
        deviations=F.array(*map(F.stddev_pop, features)),
    )
    if not stats["count"]:
        return customers.withColumn("cluster_id", F.lit(0))

    scaled_features = list(
        map(_standardize, features, stats["means"], stats["deviations"])
    )
    training = customers.select(
        array_to_vector(F.array(*scaled_features)).alias("features")
    )
    model = KMeans(k=num_clusters, seed=0, initSteps=4, maxIter=50, tol=0.01).fit(
        training
    )
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    distances = F.array(
        *(
            sum((x - c) ** 2 for x, c in zip(scaled_features, centroid))
            for centroid in centroids
        )
    )
    nearest_cluster = F.array_position(distances, F.array_min(distances)) - 1
    return customers.withColumn("cluster_id", nearest_cluster.cast("int"))


def run(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Group customers into five clusters using the ledger and settlements."""
    return cluster_debtors_by_behavior(*Inputs(spark, data_dir, settings).books())


def _standardize(feature: str, mean: float, deviation: float) -> Column:
    is_constant = deviation < 1e-9
    return F.lit(0.0) if is_constant else (F.col(feature) - mean) / deviation
