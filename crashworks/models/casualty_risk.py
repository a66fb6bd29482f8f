"""Predict the probability that a unit's primary person is injured or killed, based on earlier crashes."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashworks.models.features import (
    DEFAULT_SPLIT,
    linear_pipeline,
    person_features,
    tags,
    vehicle_features,
)
from crashworks.operators.aggregates import count_by, union_by_name
from crashworks.schemas import UNIT_KEY
from crashworks.sources.tables import Source, read_tables
from crashworks.storage.outputs import claim_output
from crashworks.storage.scratch import ScratchTable

# Death and injury counts are excluded to avoid target leakage.
CATEGORIES = (
    "level",
    "kind",
    "body_style",
    "alcohol",
    "speed",
    "decade",
    "male",
    "airbag",
)


def risk_examples(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Build one example per unit key present in both tables."""
    joined = vehicle_features(units).join(person_features(persons), UNIT_KEY)
    return joined.select(*UNIT_KEY, "first_received_ts", "casualty", *CATEGORIES)


def train_risk_model(examples: DataFrame, output: str | None = None) -> str:
    """Fit a logistic regression, save it to ``<output>/casualty_risk_model`` and return that path.

    All features are categorical, so identical examples are aggregated into weighted rows and the cost of
    a solver iteration does not grow with the table. One featureless example per class acts as a prior,
    which keeps the fit finite when a class is missing from the training data.
    """
    path = claim_output(examples.sparkSession, output, "casualty_risk_model")
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        (F.col("id") == 1).alias("casualty"), F.lit(1).alias("weight")
    )
    weighted = union_by_name(
        count_by(examples, "casualty", *CATEGORIES, name="weight"), prior
    )
    with ScratchTable(weighted, "risk-training") as materialised:
        training = materialised.frame.select(
            tags(CATEGORIES), F.col("casualty").cast("double").alias("label"), "weight"
        )
        estimator = LogisticRegression(weightCol="weight", regParam=0.001, tol=1e-5)
        linear_pipeline([], estimator).fit(training).write().overwrite().save(path)
    return path


def score_risk(model_path: str, examples: DataFrame) -> DataFrame:
    """Return each example's key, label and the ``risk`` predicted by the saved model."""
    scored = PipelineModel.load(model_path).transform(
        examples.select(*UNIT_KEY, "casualty", tags(CATEGORIES))
    )
    return scored.select(
        *UNIT_KEY, "casualty", vector_to_array("probability")[1].alias("risk")
    )


def casualty_risk_model(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    split: datetime = DEFAULT_SPLIT
) -> DataFrame:
    """Train on units received before ``split``, save the model, and score the later units with the saved model."""
    units, persons = read_tables(spark, source, "units", "primary_person")
    examples = ScratchTable(risk_examples(units, persons), "risk-examples").frame
    is_training = F.col("first_received_ts") < split
    return score_risk(
        train_risk_model(examples.filter(is_training), output),
        examples.filter(~is_training),
    )
