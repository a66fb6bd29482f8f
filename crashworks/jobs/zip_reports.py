"""Write one text report per licence state, ranking all its driver ZIP codes by crash count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashworks.functions.labels import all_not_null
from crashworks.functions.names import license_state, plain
from crashworks.operators.ranking import ranking_order
from crashworks.schemas import CRASH_KEY
from crashworks.sinks.text_reports import read_report_set, write_report_set
from crashworks.sources.tables import Source, read_table
from crashworks.storage.outputs import claim_output


def state_zip_reports(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Overwrite the reports in ``<output>/zip_reports`` and return the lines written."""
    path = claim_output(spark, output, "zip_reports")
    persons = read_table(spark, source, "primary_person").select(
        *CRASH_KEY, license_state(), plain("zip")
    )
    valid_df = persons.filter(all_not_null(CRASH_KEY) & (F.col("state") != ""))
    write_report_set(
        valid_df.groupBy("state", "zip").agg(F.count_distinct("crash_id").alias("n")),
        path,
        subject="state",
        title="Crashes by Zip Code, {state}",
        template="Zip Code {zip}: {n} crashes",
        order=ranking_order("n", "zip"),
    )
    return read_report_set(spark, path)
