"""Range filters that limit a table scan to the key ranges a load can affect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_BINS = 4_096


def build_range_filter(keys_df: DataFrame, column: str, max_ranges: int = 64) -> Column:
    """Build a predicate covering every non-null value of the integer ``column`` in the materialized ``keys_df``.

    The predicate has at most ``max_ranges`` intervals, split at the widest gaps. Parquet skips files and pages
    outside them, so for a table sorted by this column the data scanned is proportional to the load.
    """
    key = F.col(column)
    min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return F.lit(False)
    bin_id = F.shiftright(key, ((max_key - min_key) // _NUM_BINS).bit_length())
    bins = sorted(
        row[1:]
        for row in keys_df.dropna(subset=column)
        .groupBy(bin_id)
        .agg(F.min(key), F.max(key))
        .collect()
    )
    gaps_by_width = sorted(
        range(1, len(bins)), key=lambda i: bins[i - 1][1] - bins[i][0]
    )
    boundaries = [0, *sorted(gaps_by_width[: max_ranges - 1]), len(bins)]
    intervals = [
        (bins[start][0], bins[end - 1][1])
        for start, end in zip(boundaries, boundaries[1:])
    ]
    return F.expr(
        " OR ".join(
            f"`{column}` >= {low} AND `{column}` <= {high}" for low, high in intervals
        )
    )
