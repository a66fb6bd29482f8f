"""Per-unit features for the predictive models. Duplicate and conflicting rows are aggregated into one example."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashworks.functions import conditions
from crashworks.functions.labels import all_not_null, is_true, nullify_placeholders
from crashworks.schemas import UNIT_KEY

# Train/test cutoff: units first received before this time are used for training; later ones are held out.
DEFAULT_SPLIT = datetime(2024, 7, 1, tzinfo=timezone.utc)
MAX_DAMAGE_LEVEL = 7

# Number of feature hashing buckets. Every category is hashed, however rare, and each used bucket gets a coefficient.
_LABEL_BUCKETS = 1 << 20


def rated_level(column: str) -> Column:
    """Parse a damage label into a level from 0 to 7, or null if it is not on that scale."""
    digit = F.regexp_extract(column, f"^DAMAGED ([1-{MAX_DAMAGE_LEVEL}])(?![0-9])", 1)
    return F.when(F.col(column) == "NO DAMAGE", 0).when(digit != "", digit.cast("int"))


def log_bucket(count: Column) -> Column:
    """Bucket an integer on an unbounded log2 scale, preserving its sign. Values from -4 to 4 are unchanged."""
    bucket = F.signum(count) * (F.ceil(F.log2(F.abs(count))) + 2)
    return F.when(F.abs(count) <= 4, count).otherwise(bucket).cast("int")


def vehicle_features(units: DataFrame) -> DataFrame:
    """Return one row per unit key with vehicle attributes and contributing factors."""
    grouped = units.filter(all_not_null(UNIT_KEY)).groupBy(*UNIT_KEY)
    return grouped.agg(
        F.min("received_ts").alias("first_received_ts"),
        F.max(rated_level("veh_dmag_scl_1_id")).alias("level"),
        F.min(nullify_placeholders("unit_desc_id")).alias("kind"),
        F.min(nullify_placeholders("veh_make_id")).alias("make"),
        F.min(nullify_placeholders("veh_body_styl_id")).alias("body_style"),
        is_true(F.bool_or(conditions.alcohol_factor())).alias("alcohol"),
        is_true(F.bool_or(conditions.speed_factor())).alias("speed"),
    )


def person_features(persons: DataFrame) -> DataFrame:
    """Return one row per unit key with the primary person's attributes and casualty flag."""
    grouped = persons.filter(all_not_null(UNIT_KEY)).groupBy(*UNIT_KEY)
    return grouped.agg(
        is_true(F.bool_or(conditions.casualty())).alias("casualty"),
        F.floor(F.max(conditions.plausible_age()) / 10).alias("decade"),
        F.bool_or(conditions.male()).alias("male"),
        # Keep the placeholder value: it identifies people who had no airbag.
        F.min("prsn_airbag_id").alias("airbag"),
    )


def tags(categorical_columns: Sequence[str]) -> Column:
    """Hash each categorical column's ``name=value`` token to a bucket, treating null as its own category."""
    tokens = [
        F.concat_ws("=", F.lit(name), F.col(name).cast("string"))
        for name in categorical_columns
    ]
    return F.array(
        *[
            F.pmod(F.xxhash64(token), F.lit(_LABEL_BUCKETS)).cast("string")
            for token in tokens
        ]
    ).alias("tags")


def linear_pipeline(numeric_columns: Sequence[str], estimator: Estimator) -> Pipeline:
    """Build a pipeline that encodes ``tags`` and the numeric columns as ``features`` for ``estimator``."""
    encoder = CountVectorizer(
        inputCol="tags", outputCol="tag_vector", vocabSize=_LABEL_BUCKETS, binary=True
    )
    assembler = VectorAssembler(
        inputCols=["tag_vector", *numeric_columns], outputCol="features"
    )
    return Pipeline(stages=[encoder, assembler, estimator])
