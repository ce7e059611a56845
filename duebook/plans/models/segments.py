"""Segment accounts by payment behaviour."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, xxhash64

from duebook.functions.money import ratio
from duebook.operators.joins import lookup
from duebook.plans.collection.accounts import payment_behaviour
from duebook.settings import DEFAULT_AS_OF
from duebook.sources.workspace import checkpoint

PAYMENT_FEATURES = ["late_share", "unsettled_share", "median_delay"]

_MAX_KMEANS_ATTEMPTS = 10


def payer_segments(
    spark: SparkSession,
    source: str,
    *,
    segments: int = 4,
    min_invoices: int = 5,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Cluster accounts with at least ``min_invoices`` invoices by payment behaviour; segment 1 pays fastest."""
    accounts = payment_behaviour(spark, source, as_of=as_of).filter(
        col("invoices") >= min_invoices
    )
    features = accounts.select(
        "acct_no",
        ratio("late", "invoices").alias("late_share"),
        ratio("unsettled", "invoices").alias("unsettled_share"),
        "median_delay",
    )
    return segment_accounts(checkpoint(features), segments)


def segment_accounts(accounts: DataFrame, num_segments: int) -> DataFrame:
    """Add a ``segment`` column from k-means on standardised ``PAYMENT_FEATURES``, ranked by mean ``median_delay``."""
    points = checkpoint(accounts.groupBy(PAYMENT_FEATURES).count())
    if points.count() <= num_segments:
        clusters = points.withColumn("cluster", xxhash64(*PAYMENT_FEATURES))
    else:
        clusters = _fit_kmeans(accounts, points, num_segments)
    mean_delay = ratio(F.sum(col("median_delay") * col("count")), F.sum("count")).alias(
        "delay"
    )
    ranking = [
        row.cluster
        for row in clusters.groupBy("cluster")
        .agg(mean_delay)
        .orderBy("delay", "cluster")
        .take(num_segments)
    ]
    segment = array_position(
        lit(ranking).cast("array<long>"), col("cluster").cast("long")
    ).cast("int")
    segment_lookup = clusters.select(*PAYMENT_FEATURES, segment.alias("segment"))
    return lookup(accounts, segment_lookup, PAYMENT_FEATURES, "inner").select(
        *accounts.columns, "segment"
    )


def _fit_kmeans(accounts: DataFrame, points: DataFrame, num_clusters: int) -> DataFrame:
    """Cluster the distinct points weighted by account count, retrying with a new seed if any cluster is empty."""
    assembler = VectorAssembler(inputCols=PAYMENT_FEATURES, outputCol="habits")
    scaler = StandardScaler(inputCol="habits", outputCol="features", withMean=True).fit(
        assembler.transform(accounts)
    )
    scaled = scaler.transform(assembler.transform(points))
    for seed in range(_MAX_KMEANS_ATTEMPTS):
        model = KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=5,
            weightCol="count",
            predictionCol="cluster",
        ).fit(scaled)
        if all(model.summary.clusterSizes):
            return model.transform(scaled)
    raise RuntimeError(
        f"k-means found fewer than {num_clusters} clusters in {_MAX_KMEANS_ATTEMPTS} starts"
    )
