"""Impute damage levels so that damage analyses need not drop units without a valid label."""

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashworks.models.features import (
    DEFAULT_SPLIT,
    MAX_DAMAGE_LEVEL,
    linear_pipeline,
    person_features,
    log_bucket,
    tags,
    vehicle_features,
)
from crashworks.operators.salted_joins import lookup
from crashworks.schemas import CRASH_KEY, UNIT_KEY
from crashworks.sources.tables import Source, read_tables
from crashworks.storage.scratch import ScratchTable

_OWN_CATEGORIES = (
    "kind",
    "make",
    "body_style",
    "alcohol",
    "speed",
    "casualty",
    "airbag",
)
# L2 regularization as a pseudo-count: shrinks each category's coefficient like about this many zero-effect examples.
_PRIOR_EXAMPLES = 20


def damage_level_model(
    spark: SparkSession, source: Source, *, split: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Predict each unit's damage level from vehicle and person features and the damage to other units in the crash.

    ``role`` is ``missing`` for a unit without a level, ``train`` for one received before ``split``
    and ``test`` otherwise. The model is fit on ``train`` units only; ``test`` units are held out for evaluation.
    """
    units, persons = read_tables(spark, source, "units", "primary_person")
    level = F.col("level")
    is_train = F.col("role") == "train"
    role = (
        F.when(level.isNull(), "missing")
        .when(F.col("first_received_ts") < split, "train")
        .otherwise("test")
    )
    unit_features = vehicle_features(units).join(
        person_features(persons), UNIT_KEY, "left"
    )
    feature_table = ScratchTable(
        unit_features.select(*UNIT_KEY, "level", role.alias("role"), *_OWN_CATEGORIES),
        "damage-examples",
        lowest=F.min(F.when(is_train, level)),
        highest=F.max(F.when(is_train, level)),
    )
    output_columns = [*UNIT_KEY, "level", "role"]
    min_level = feature_table.metrics["lowest"]
    max_level = feature_table.metrics["highest"]
    if min_level == max_level:
        # Fall back to a constant prediction when the training set has fewer than two distinct levels.
        constant_estimate = (
            MAX_DAMAGE_LEVEL / 2 if min_level is None else float(min_level)
        )
        return feature_table.frame.select(
            *output_columns, F.lit(constant_estimate).alias("estimate")
        )

    examples = _add_other_unit_features(feature_table.frame)
    categorical_columns = [*_OWN_CATEGORIES, "others"]
    # Aggregating examples with identical features into a mean label and a weight preserves the least-squares fit.
    grouped = examples.filter(is_train).groupBy(*categorical_columns, "others_level")
    weighted_examples = grouped.agg(
        F.avg(level).alias("label"), F.count("*").alias("weight")
    )
    moments = {
        f"moment{power}": F.sum(F.col("weight") * F.pow("label", power))
        for power in range(3)
    }
    with ScratchTable(weighted_examples, "damage-training", **moments) as train_table:
        count, label_sum, sum_squares = map(train_table.metrics.get, moments)
        # Compensate for MLlib dividing the penalty by the standard deviation of the labels.
        reg_param = (
            _PRIOR_EXAMPLES
            / count
            * max(sum_squares / count - (label_sum / count) ** 2, 0) ** 0.5
        )
        estimator = LinearRegression(
            weightCol="weight", regParam=reg_param, standardization=False
        )
        model = linear_pipeline(["others_level"], estimator).fit(
            train_table.frame.select("*", tags(categorical_columns))
        )
    estimate = F.least(
        F.greatest("prediction", F.lit(0.0)), F.lit(float(MAX_DAMAGE_LEVEL))
    )
    return model.transform(examples.select("*", tags(categorical_columns))).select(
        *output_columns, estimate.alias("estimate")
    )


def _add_other_unit_features(examples: DataFrame) -> DataFrame:
    """Add the count (``others``) and mean level (``others_level``) of the other labelled units in each crash.

    Both are leave-one-out aggregates: crash totals minus the unit's own contribution. Training units
    aggregate only other training units, so held-out labels do not leak into the fit.
    """
    level = F.col("level")
    is_train = F.col("role") == "train"
    crash_totals = examples.groupBy(*CRASH_KEY).agg(
        F.count(level).alias("rated"),
        F.sum(level).alias("levels"),
        F.count_if(is_train).alias("training_rated"),
        F.sum(F.when(is_train, level)).alias("training_levels"),
    )
    other_count = F.when(is_train, F.col("training_rated")).otherwise(
        F.col("rated")
    ) - level.isNotNull().cast("int")
    other_level_sum = F.when(is_train, F.col("training_levels")).otherwise(
        F.col("levels")
    ) - F.zeroifnull(level)
    return lookup(examples, crash_totals, CRASH_KEY).select(
        *examples.columns,
        log_bucket(other_count).alias("others"),
        F.zeroifnull(F.try_divide(other_level_sum, other_count)).alias("others_level"),
    )
