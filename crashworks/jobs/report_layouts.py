"""Definitions of the ten reports: the analysis and output format of each."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashworks.plans import documented, make_totals, published
from crashworks.sinks.text_reports import write_single_line_report, write_report
from crashworks.sources.tables import Source


@dataclass(frozen=True)
class Layout:
    """A row format. Rows are sorted by ``listed_by`` below the title, or written on the title line if it is unset."""

    template: str
    listed_by: str | None = None

    def write(self, result_df: DataFrame, path: str, title: str) -> None:
        """Overwrite the report at ``path``."""
        if self.listed_by:
            sort_cols = [F.col(self.listed_by).asc_nulls_last()]
            write_report(
                result_df,
                path,
                title,
                self.template,
                sort_cols,
                few_rows=self.listed_by == "rank",
            )
        else:
            write_single_line_report(result_df, path, title, self.template)


@dataclass(frozen=True)
class Report:
    """An analysis with its layout and default title."""

    analysis: Callable[[SparkSession, Source], DataFrame]
    layout: Layout
    title: str


# Downstream consumers depend on these line formats.
_CRASH_COUNT = Layout("{crash_count}")
_UNIT_COUNT = Layout("{unit_count}")
_MAKE_COUNT = Layout("{make_count}")
_STATE = Layout("{state}: {n}")
_MAKES = Layout("{make}: {n}", "rank")
_STYLES = Layout("Body Style {body_style}: Ethnicity {ethnicity}", "body_style")
_ZIPS = Layout("Zip Code {zip}: {n} crashes", "rank")
_OFFENCES = Layout("Vehicle Make {make}: {n} offences", "rank")

_PUBLISHED = {
    1: Report(
        published.high_fatality_crashes_with_male,
        _CRASH_COUNT,
        "Crashes with a male and 3+ dead in one unit",
    ),
    2: Report(published.motor_vehicle_count, _UNIT_COUNT, "Motor vehicles recorded"),
    3: Report(
        published.top_makes_fatal_no_airbag,
        _MAKES,
        "Makes present at deaths without an airbag",
    ),
    4: Report(
        published.hit_and_run_licensed_makes,
        _MAKE_COUNT,
        "Makes that fled a crash with a licensed person",
    ),
    5: Report(
        published.top_state_non_female,
        _STATE,
        "Licence state with the most non-female persons",
    ),
    6: Report(
        published.makes_by_casualties,
        _MAKES,
        "Makes ranked 3 to 5 by casualties in their crashes",
    ),
    7: Report(
        published.top_ethnicity_per_body_style,
        _STYLES,
        "Top ethnic group in each style's crashes",
    ),
    8: Report(
        published.top_zips_alcohol,
        _ZIPS,
        "Home ZIP codes of persons in alcohol crashes",
    ),
    9: Report(
        published.severe_insured_no_property,
        _CRASH_COUNT,
        "Severe insured crashes with a no-damage entry",
    ),
    10: Report(
        published.top_makes_speeding,
        _OFFENCES,
        "Makes present in crashes with speeding charges",
    ),
}
_DOCUMENTED = {
    1: Report(
        documented.crashes_with_many_male_deaths,
        _CRASH_COUNT,
        "Crashes that killed 3+ males",
    ),
    2: Report(documented.two_wheeler_count, _UNIT_COUNT, "Two-wheelers recorded"),
    3: Report(
        documented.top_makes_driver_killed_no_airbag,
        _MAKES,
        "Makes whose driver died without an airbag",
    ),
    4: Report(
        documented.licensed_hit_and_run_count,
        _UNIT_COUNT,
        "Hit-and-run vehicles with a licensed driver",
    ),
    5: Report(
        documented.top_state_crashes_without_females,
        _STATE,
        "State with the most crashes without a female",
    ),
    6: Report(
        documented.makes_by_driver_casualties,
        _MAKES,
        "Makes ranked 3 to 5 by casualties of their drivers",
    ),
    7: Report(
        documented.top_driver_ethnicity_per_body_style,
        _STYLES,
        "Top ethnic group of each style's drivers",
    ),
    8: Report(
        documented.top_zips_drivers_under_alcohol,
        _ZIPS,
        "Home ZIP codes of drivers under alcohol",
    ),
    9: Report(
        documented.severe_insured_property_spared,
        _CRASH_COUNT,
        "Severe insured crashes that hit no property",
    ),
    10: Report(
        documented.top_makes_licensed_speeders,
        _OFFENCES,
        "Makes of licensed drivers charged with speeding",
    ),
}

REPORTS = {"published": _PUBLISHED, "documented": _DOCUMENTED}

# Analyses that can share a single join, mapped to their equivalent queries on ``make_totals``.
MAKE_TOTALS_QUERIES = {
    published.high_fatality_crashes_with_male: make_totals.high_fatality_crashes_with_male,
    published.top_makes_fatal_no_airbag: make_totals.top_makes_fatal_no_airbag,
    published.hit_and_run_licensed_makes: make_totals.hit_and_run_licensed_makes,
    published.makes_by_casualties: make_totals.makes_by_casualties,
    published.top_makes_speeding: make_totals.top_makes_speeding,
}
