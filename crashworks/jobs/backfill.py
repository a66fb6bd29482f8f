"""Split a table's history into loads to backfill an incremental job."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_CUTOFFS = (
    datetime(2024, 1, 1, tzinfo=timezone.utc),
    datetime(2024, 7, 1, tzinfo=timezone.utc),
)


def arrival_periods(cutoffs: Sequence[datetime]) -> dict[str, Column]:
    """Return a ``received_ts`` filter for each period before, between and after the cutoffs, keyed by load id."""
    received_ts = F.col("received_ts")
    bounds = [None, *sorted(cutoffs), None]
    filters = {}
    for start, end in zip(bounds, bounds[1:]):
        load_id = "..".join(
            bound.isoformat() if bound else "" for bound in (start, end)
        )
        filters[load_id] = (received_ts >= start if start else F.lit(True)) & (
            received_ts < end if end else F.lit(True)
        )
    return filters
