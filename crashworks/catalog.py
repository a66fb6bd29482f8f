"""Registry of the queries, jobs and streams exposed by the CLI."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from crashworks.streaming.charge_ingest import ChargeIngest
from crashworks.streaming.fatality_alerts import MaleFatalityAlerts
from crashworks.streaming.hit_and_run import HitAndRunMatches
from crashworks.streaming.running_totals import DailyUnits, SpeedingMakes, StateCounts

_PACKAGES = ("plans", "quality", "models", "jobs", "sources")

STREAMS = {
    "state_counts": StateCounts,
    "speeding_makes": SpeedingMakes,
    "daily_units": DailyUnits,
    "male_fatality_alerts": MaleFatalityAlerts,
    "hit_and_run_matches": HitAndRunMatches,
    "distinct_charges": ChargeIngest,
}


def batch_queries() -> dict[str, Callable[..., DataFrame]]:
    """Discover public functions whose only positional parameters are ``spark`` and ``source``, keyed by name."""
    queries = {}
    for package_name in _PACKAGES:
        package = importlib.import_module(f"crashworks.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in vars(
                importlib.import_module(module_info.name)
            ).items():
                if (
                    inspect.isfunction(function)
                    and function.__module__ == module_info.name
                    and _is_query(function)
                ):
                    queries[name] = function
    return queries


def _is_query(function: Callable) -> bool:
    return not function.__name__.startswith("_") and inspect.getfullargspec(
        function
    ).args == ["spark", "source"]
