"""Data profiling and spelling normalization for string columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from crashworks.functions.labels import PLACEHOLDERS, is_missing, is_placeholder
from crashworks.functions.names import plain
from crashworks.operators.aggregates import count_by, union_by_name, sum_where
from crashworks.operators.spelling import build_spelling_corrections
from crashworks.schemas import MAIN_TABLES
from crashworks.sources.tables import Source, read_table
from crashworks.storage.scratch import ScratchTable


def column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each string column of the main tables: null, placeholder and distinct counts, and the mode."""
    value_counts = union_by_name(
        *[
            _value_counts(read_table(spark, source, table), table)
            for table in MAIN_TABLES
        ]
    )
    value, row_count = F.col("value"), F.col("n")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-row_count).alias("rarity"), value))
    )
    return value_counts.groupBy("table_name", "column_name").agg(
        F.sum(row_count).alias("row_count"),
        sum_where(value.isNull()).alias("nulls"),
        sum_where(is_placeholder(value)).alias("placeholders"),
        F.count_if(row_count > 0).alias("distinct_values"),
        most_frequent["value"].alias("top_value"),
        F.zeroifnull(-most_frequent["rarity"]).alias("top_count"),
    )


def make_spelling_map(
    spark: SparkSession, source: Source, *, ratio: int = 20
) -> DataFrame:
    """Map misspelled, padded or lowercase makes to their canonical spelling, so rankings don't split a make.

    A spelling is treated as a typo when another that differs by one character is ``ratio`` times as frequent.
    """
    raw_counts = count_by(
        read_table(spark, source, "units"), plain("make"), name="unit_rows"
    )
    cleaned_counts = ScratchTable(
        raw_counts.withColumn("cleaned", F.trim(F.upper("make"))), "makes"
    ).frame
    makes = cleaned_counts.filter(~is_missing("cleaned", ["", *PLACEHOLDERS]))
    spelling_counts = makes.groupBy(F.col("cleaned").alias("form")).agg(
        F.sum("unit_rows").alias("weight")
    )
    corrections = build_spelling_corrections(spelling_counts, ratio).toDF(
        "cleaned", "standard_make"
    )
    return makes.join(corrections, "cleaned").select(
        "make", "unit_rows", "cleaned", "standard_make"
    )


def _value_counts(df: DataFrame, table: str) -> DataFrame:
    """Count rows per value of each string column in one scan. Zero-count rows keep empty tables in the output."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    counts = count_by(
        df.select(F.posexplode(F.array(*string_columns)).alias("position", "value")),
        "position",
        "value",
    )
    zero_counts = df.sparkSession.range(0, len(string_columns), numPartitions=1).select(
        F.col("id").cast("int").alias("position"), F.lit(0).alias("n")
    )
    column_name = F.lit([name.lower() for name in string_columns])[F.col("position")]
    return union_by_name(counts, zero_counts).select(
        F.lit(table).alias("table_name"), column_name.alias("column_name"), "value", "n"
    )
