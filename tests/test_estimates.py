"""Tests that sketch-based estimates stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right

import pytest

from crashworks.jobs.vehicle_rollup import approx_vehicle_rollup, roll_up
from crashworks.plans.estimates import (
    approx_distinct_by_make,
    approx_frequent_charges,
    approx_reporting_delay,
)
from crashworks.sources.tables import read_table
from tests.support import timestamp_at, rows, run_sql, write_tables

IS_KNOWN_SQL = "upper({}) NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'INVALID VALUE')"


@pytest.fixture(scope="module")
def long_tailed(tmp_path_factory):
    """Write long-tailed tables whose cardinality is too high for any of the sketches to be exact."""
    rng = random.Random(5)
    units = [
        {
            "crash_id": i // 2,
            "vin": f"V{rng.randrange(150_000)}",
            "veh_make_id": f"M{int(rng.expovariate(1))}",
            "veh_lic_state_id": f"S{int(rng.expovariate(2))}",
            "crash_ts": timestamp_at(days=rng.randrange(-40, 40)),
            "received_ts": timestamp_at(seconds=rng.lognormvariate(13, 1)),
        }
        for i in range(200_000)
    ]
    frequent_texts = [
        f" wording  {count}"
        for count in (390, 399, 450, 500, 501, 30_000)
        for _ in range(count)
    ]
    texts = (
        frequent_texts
        + [f"rare {i}" for i in range(100_000 - len(frequent_texts))]
        + ["  ", None]
    )
    rng.shuffle(texts)
    return write_tables(
        tmp_path_factory.mktemp("tails"),
        units=units,
        charges=[{"charge": text} for text in texts],
    )


@pytest.fixture(params=["long_tailed", "larger_tables", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_estimates(actual_rows, expected_rows, num_approx_columns):
    assert len(actual_rows) == len(expected_rows)
    for actual, expected in zip(actual_rows, expected_rows):
        assert actual[:-num_approx_columns] == expected[:-num_approx_columns]
        for estimate, exact in zip(
            actual[-num_approx_columns:], expected[-num_approx_columns:]
        ):
            assert abs(estimate - exact) <= (max(3, 0.05 * exact) if exact else 0)


def test_distinct_counts_by_make(spark, folder):
    sql = f"""SELECT veh_make_id, count(*), count(DISTINCT crash_id), count(DISTINCT vin) FILTER ({IS_KNOWN_SQL.format("vin")})
              FROM units GROUP BY 1"""
    assert_estimates(
        rows(approx_distinct_by_make(spark, folder)), rows(run_sql(folder, sql)), 2
    )


def test_vehicle_rollup_is_reproducible_from_stored_sketches(spark, folder, tmp_path):
    sql = f"""SELECT veh_lic_state_id, period, count(*), count(DISTINCT vin)
              FROM (SELECT *, strftime(make_timestamp(epoch_us(crash_ts)), '%Y-%m') AS month,
                           unnest([month, month[:4], 'all']) AS period FROM units)
              WHERE crash_ts IS NOT NULL AND {IS_KNOWN_SQL.format("vin")} AND {IS_KNOWN_SQL.format("veh_lic_state_id")}
              GROUP BY ALL"""
    result = rows(approx_vehicle_rollup(spark, folder, output=str(tmp_path)))
    assert_estimates(result, rows(run_sql(folder, sql)), 1)
    assert rows(roll_up(spark.read.parquet(f"{tmp_path}/monthly_vehicles"))) == result


@pytest.mark.parametrize("query", [approx_distinct_by_make, approx_vehicle_rollup])
def test_estimates_are_invariant_to_duplicates_and_row_order(spark, long_tailed, query):
    units_df = read_table(spark, long_tailed, "units")
    doubled = {"units": units_df.union(units_df).repartition(5)}
    assert rows(query(spark, doubled).drop("unit_rows")) == rows(
        query(spark, long_tailed).drop("unit_rows")
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_frequent_charges(spark, folder, partitions):
    sql = """SELECT trim(regexp_replace(upper(charge), ' +', ' ', 'g')) AS wording, count(*)
             FROM charges WHERE wording <> '' GROUP BY 1"""
    exact_counts = dict(rows(run_sql(folder, sql)))
    total = sum(exact_counts.values())
    charges_df = read_table(spark, folder, "charges").repartition(partitions)
    result = rows(approx_frequent_charges(spark, {"charges": charges_df}))
    assert {wording for wording, *_ in result} >= {
        wording for wording, n in exact_counts.items() if n >= 0.005 * total
    }
    for wording, estimate, total_rows in result:
        assert total_rows == total
        assert exact_counts[wording] >= 0.004 * total
        assert abs(estimate - exact_counts[wording]) <= 0.001 * total


def test_reporting_delay(spark, folder):
    sql = """SELECT date_trunc('month', make_timestamp(epoch_us(crash_ts)))::DATE,
                    list_sort(list(floor((epoch_us(received_ts) - epoch_us(crash_ts)) / 1e6)::BIGINT))
             FROM units WHERE crash_ts IS NOT NULL GROUP BY 1"""
    exact = dict(rows(run_sql(folder, sql)))
    result = rows(approx_reporting_delay(spark, folder))
    assert [(month, n) for month, n, *_ in result] == [
        (month, len(delays)) for month, delays in exact.items()
    ]
    for month, n, *estimates in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(exact[month], estimate) + 1,
                bisect_right(exact[month], estimate) + 1,
            )
            assert any(abs(rank - quantile * n) <= 0.002 * n + 1 for rank in ranks)
