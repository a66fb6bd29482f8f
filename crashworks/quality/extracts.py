"""Schema checks for delivered CSV files before they are loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashworks.functions.csv_fields import field_value
from crashworks.functions.text import to_integer
from crashworks.sources.deliveries import Delivery
from crashworks.sources.tables import Source, read_table

# Candidate types for schema inference, narrowest first.
_TYPES = ["int", "bigint", "string"]
_INT, _BIGINT, _STRING = range(len(_TYPES))


def csv_schema_report(spark: SparkSession, source: Source) -> DataFrame:
    """Infer each delivered file's column types, and report missing columns, extra columns and leading-zero loss.

    ``loses_zeros`` flags a column, such as ZIP codes, that looks numeric but has leading zeros which
    type inference would drop. A header that is not valid CSV is treated as having no columns.
    """
    delivery = Delivery(read_table(spark, source, "extract_lines"))
    header_names = F.col("names")
    columns = delivery.headers.withColumn(
        "column_name", F.explode(F.array_union("required", header_names))
    ).select(
        "file_name",
        "column_name",
        F.nullifzero(F.array_position(header_names, F.col("column_name")))
        .cast("int")
        .alias("position"),
        F.array_contains("required", F.col("column_name")).alias("required"),
    )
    is_present = F.col("position").isNotNull()
    type_index = F.coalesce("widest", F.lit(_STRING))
    return columns.join(
        _infer_column_types(delivery), ["file_name", "position"], "left"
    ).select(
        "file_name",
        "column_name",
        F.when(~is_present, "missing")
        .when(F.col("required"), "present")
        .otherwise("extra")
        .alias("status"),
        "position",
        F.when(is_present, F.lit(_TYPES)[type_index]).alias("inferred_type"),
        F.when(is_present, (type_index != _STRING) & F.col("padded")).alias(
            "loses_zeros"
        ),
    )


def _infer_column_types(delivery: Delivery) -> DataFrame:
    """Infer the widest required type and flag leading zeros for each file and column position with non-null values."""
    records = delivery.body().filter(F.size("fields") == F.col("width"))
    cells = records.select("file_name", F.posexplode("fields").alias("index", "raw"))
    values = cells.select(
        "file_name",
        (F.col("index") + 1).alias("position"),
        field_value(F.col("raw")).alias("text"),
    )
    text, number = F.col("text"), F.col("number")
    type_index = (
        F.when(number.isNull(), _STRING)
        .when(number.between(-(2**31), 2**31 - 1), _INT)
        .otherwise(_BIGINT)
    )
    return (
        values.filter(text.isNotNull())
        .withColumn("number", to_integer(text, "long"))
        .groupBy("file_name", "position")
        .agg(
            F.max(type_index).alias("widest"),
            F.bool_or(text.startswith("0") & (text != "0")).alias("padded"),
        )
    )
