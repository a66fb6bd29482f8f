"""Cluster driver ZIP codes by risk profile to target prevention campaigns."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashworks.functions import conditions
from crashworks.functions.names import plain
from crashworks.operators.aggregates import sum_where
from crashworks.operators.weighted_joins import weighted_unit_join
from crashworks.schemas import UNIT_KEY
from crashworks.session import run_concurrently
from crashworks.sources.tables import Source, read_tables
from crashworks.storage.scratch import ScratchTable

RATES = {
    "alcohol_rate": conditions.alcohol_factor,
    "speed_rate": conditions.speed_factor,
    "hit_and_run_rate": conditions.hit_and_run,
}


def zip_risk_rates(units: DataFrame, persons: DataFrame, min_pairs: int) -> DataFrame:
    """Compute risk factor rates for each five-digit ZIP code with at least ``min_pairs`` driver-unit pairs."""
    vehicles = units.select(
        *UNIT_KEY, *[condition().alias(name) for name, condition in RATES.items()]
    )
    drivers = persons.select(*UNIT_KEY, plain("zip")).filter(
        F.col("zip").rlike(r"\A[0-9]{5}\z")
    )
    rate_exprs = [(sum_where(name) / F.sum("n")).alias(name) for name in RATES]
    rates = (
        weighted_unit_join(vehicles, drivers)
        .groupBy("zip")
        .agg(F.sum("n").alias("n"), *rate_exprs)
    )
    return rates.filter(F.col("n") >= min_pairs)


def zip_risk_clusters(
    spark: SparkSession,
    source: Source,
    *,
    clusters: int = 4,
    min_pairs: int = 30,
    restarts: int = 6
) -> DataFrame:
    """Divide ZIP codes by their rates of alcohol, speeding and hit-and-run.

    K-means can settle on a poor division, so it runs from several starts side by side and the
    tightest division without empty clusters is kept.
    """
    rates = ScratchTable(
        zip_risk_rates(
            *read_tables(spark, source, "units", "primary_person"), min_pairs
        ),
        "zip-rates",
    )
    if not rates.rows:
        return rates.frame.withColumn("cluster", F.lit(0))
    features_df = VectorAssembler(
        inputCols=list(RATES), outputCol="features"
    ).transform(rates.frame)

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=clusters,
            seed=seed,
            initSteps=clusters,
            tol=0.0,
            maxIter=500,
            predictionCol="cluster",
        )
        return kmeans.fit(features_df)

    def score_model(model: KMeansModel) -> tuple[int, float]:
        return (
            clusters - sum(size > 0 for size in model.summary.clusterSizes),
            model.summary.trainingCost,
        )

    best_model = min(
        run_concurrently(
            spark, [partial(fit_kmeans, seed) for seed in range(restarts)]
        ),
        key=score_model,
    )
    return best_model.transform(features_df).drop("features")
