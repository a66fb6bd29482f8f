"""Tests that streaming jobs match their reference SQL across batch boundaries, restarts and failures."""

import json
import os
import time
from dataclasses import replace
from itertools import count, pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crashworks.catalog import STREAMS
from crashworks.cli import main
from crashworks.definitions import get_reference_sql
from crashworks.streaming.charge_ingest import ChargeIngest
from crashworks.streaming.fatality_alerts import MaleFatalityAlerts
from crashworks.streaming.feeds import Feed
from crashworks.streaming.hit_and_run import HitAndRunMatches
from crashworks.streaming.running_totals import DailyUnits, SpeedingMakes
from tests.support import (
    make_arrow_table,
    assert_results_equal,
    timestamp_at,
    read_records,
    rows,
    rows_scanned,
    run_sql,
    write_tables,
)

_MTIME_COUNTER = count(int(time.time()) - 3_600)


@pytest.fixture
def feed(tmp_path):
    return Feed(str(tmp_path / "landing"), files_per_batch=1)


def write_landing_file(feed, table, records):
    mtime = next(_MTIME_COUNTER)
    path = Path(feed.landing, table, f"{mtime}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, records), path)
    os.utime(path, (mtime, mtime))


def write_landing_slices(feed, tables_dir, *boundaries):
    """Write one landing file per slice. ``boundaries`` are fractions of each table sorted by ``received_ts``."""
    for table in ("units", "primary_person", "charges"):
        records = sorted(
            read_records(tables_dir, table), key=lambda row: row["received_ts"]
        )
        for start, end in pairwise(boundaries):
            write_landing_file(
                feed,
                table,
                records[int(start * len(records)) : int(end * len(records))],
            )


def create(spark, name, output, static_tables):
    return STREAMS[name](
        spark, str(output), *([static_tables] if STREAMS[name] is SpeedingMakes else [])
    )


def test_late_and_undated_units_are_quarantined(spark, feed, tmp_path):
    arrival_times = [
        timestamp_at(hours=720),
        timestamp_at(hours=720, microseconds=1),
        timestamp_at(hours=-1),
    ]
    units = [
        {"crash_id": crash_id, "crash_ts": timestamp_at(), "received_ts": received_ts}
        for crash_id, received_ts in enumerate(arrival_times)
    ]
    write_landing_file(feed, "units", [*units, {"crash_id": 9}])
    assert (
        main(
            [
                "stream",
                "daily_units",
                "--landing",
                feed.landing,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    job = DailyUnits(spark, str(tmp_path / "out"))
    assert rows(job.read()) == [(timestamp_at().date(), 1, 2, 0, 0, 0)]
    assert rows(job.set_aside().select("crash_id")) == [(1,), (9,)]


def test_alert_is_emitted_once_by_batch_that_reaches_threshold(spark, feed, tmp_path):
    job = MaleFatalityAlerts(spark, str(tmp_path / "out"))
    for month in range(5):
        fatality = {
            "crash_id": 1,
            "prsn_gndr_id": "MALE",
            "death_cnt": 1,
            "received_ts": timestamp_at(days=30 * month),
        }
        write_landing_file(feed, "primary_person", [fatality] * (1 if month < 4 else 5))
        job.start(feed).awaitTermination()
        assert rows(job.read()) == (
            [] if month < 2 else [(1, timestamp_at(days=60), timestamp_at())]
        )


def test_redelivered_charges_are_deduplicated_but_quarantine_keeps_duplicates(
    spark, feed, tmp_path
):
    charges = [
        {"crash_id": 1, "received_ts": timestamp_at(days=1)},
        {"crash_id": 1},
        {"crash_id": 1, "charge": ""},
    ]
    charges += [{"charge": "x"}] * 3
    write_landing_file(feed, "charges", charges)
    write_landing_file(feed, "charges", charges)
    job = ChargeIngest(spark, str(tmp_path / "out"))
    job.start(feed).awaitTermination()
    assert rows(job.read()) == [
        (1, None, "", timestamp_at()),
        (1, None, None, timestamp_at()),
    ]
    assert rows(job.quarantined()) == [(None, None, "x", timestamp_at())] * 6


def test_join_window_is_exactly_one_week_and_expired_state_is_evicted(
    spark, feed, tmp_path
):
    def make_unit(crash_id, **offset):
        return {
            "crash_id": crash_id,
            "unit_nbr": 1,
            "veh_hnr_fl": "Y",
            "received_ts": timestamp_at(**offset),
        }

    def make_person(crash_id, **offset):
        licence = {"drvr_lic_type_id": "DRIVER LICENSE", "drvr_lic_cls_id": "CLASS C"}
        return {
            "crash_id": crash_id,
            "unit_nbr": 1,
            "received_ts": timestamp_at(**offset),
            **licence,
        }

    # Daylight saving time starts between days 65 and 72 in the session time zone.
    batches = [
        (
            [make_unit(1, days=65), make_unit(2, days=65), make_unit(8, days=72)],
            [make_person(3, days=65), make_person(9, days=72)],
        ),
        ([make_unit(7, days=72)], [make_person(6, days=72)]),
        (
            [make_unit(3, days=72)],
            [make_person(1, days=72), make_person(2, days=72, microseconds=1)],
        ),
        ([make_unit(4, days=200)], [make_person(5, days=200)]),
    ]
    for units, persons in batches:
        write_landing_file(feed, "units", units)
        write_landing_file(feed, "primary_person", persons)
    job = HitAndRunMatches(spark, str(tmp_path / "out"))
    query = job.start(feed)
    query.awaitTermination()
    assert rows(job.read().select("crash_id")) == [(1,), (3,)]
    assert rows(job.set_aside()) == []
    # Five units and five persons have expired. The state store held eight copies of each unit and two of each person.
    assert (
        sum(
            progress.stateOperators[0].numRowsRemoved
            for progress in query.recentProgress
        )
        == 5 * 8 + 5 * 2
    )

    write_landing_file(feed, "units", [make_unit(6, days=72)])
    job.start(feed).awaitTermination()
    assert rows(job.set_aside()) == [(6, 1, None, None, timestamp_at(days=72), None)]


def test_new_hot_key_is_distributed_across_partitions_after_empty_start(
    spark, empty, feed, tmp_path
):
    job = HitAndRunMatches(spark, str(tmp_path / "out"))
    write_landing_slices(feed, empty, 0, 1)
    job.start(feed).awaitTermination()
    join_key = {"crash_id": 1, "unit_nbr": 1}
    licence = {"drvr_lic_type_id": "DRIVER LICENSE", "drvr_lic_cls_id": "CLASS C"}
    write_landing_file(feed, "units", [{**join_key, "veh_hnr_fl": "Y"}])
    write_landing_file(
        feed,
        "primary_person",
        [
            {**join_key, **licence, "received_ts": timestamp_at(seconds=second)}
            for second in range(2_000)
        ],
    )
    job.start(feed).awaitTermination()
    assert job.read().count() == 2_000
    state_df = spark.read.load(
        str(tmp_path / "out" / "_checkpoint"), "statestore", joinSide="right"
    )
    partition_sizes = [
        size for _, size in rows(state_df.groupBy("partition_id").count())
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_charge_batch_scans_only_its_crash_id_range(spark, feed, tmp_path):
    labels = {
        "veh_make_id": "A",
        "veh_lic_state_id": "TX",
        "veh_color_id": "RED",
        "drvr_lic_type_id": "DRIVER LICENSE",
    }
    crashes_df = (
        spark.range(400_000)
        .toDF("crash_id")
        .withColumns({name: F.lit(value) for name, value in labels.items()})
    )
    job = SpeedingMakes(
        spark,
        str(tmp_path / "out"),
        {"units": crashes_df, "primary_person": crashes_df},
    )
    write_landing_file(feed, "charges", [])
    query = job.start(replace(feed, interval="0 seconds"))

    def process_speeding_charge():
        staging_feed = Feed(str(tmp_path / "staged"))
        write_landing_file(
            staging_feed, "charges", [{"crash_id": 7, "charge": "SPEEDING"}]
        )
        next(Path(staging_feed.landing).rglob("*.parquet")).rename(
            Path(feed.landing, "charges", "speeder.parquet")
        )
        query.processAllAvailable()

    try:
        assert rows_scanned(spark, process_speeding_charge) < 50_000
    finally:
        query.stop()
    assert rows(job.read()) == [("A", 1, 1)]


def test_hot_keys_on_both_sides_are_salted_without_changing_join_results(
    spark, feed, tmp_path
):
    def make_skewed_records(num_rows, hot_crash_id, **columns):
        crash_ids = [
            hot_crash_id if i % 2_000 else 3 - hot_crash_id for i in range(num_rows)
        ]
        return [
            {
                "crash_id": crash_id,
                "unit_nbr": 1,
                "received_ts": timestamp_at(minutes=3 * i),
                **columns,
            }
            for i, crash_id in enumerate(crash_ids)
        ]

    tables_dir = write_tables(
        tmp_path / "tables",
        units=make_skewed_records(6_000, 1, veh_hnr_fl="Y"),
        primary_person=make_skewed_records(
            6_000, 2, drvr_lic_type_id="DRIVER LICENSE", drvr_lic_cls_id="CLASS C"
        ),
    )
    job = HitAndRunMatches(spark, str(tmp_path / "out"))
    for boundaries in ((0, 0.4, 0.8), (0.8, 1)):
        write_landing_slices(feed, tables_dir, *boundaries)
        job.start(feed).awaitTermination()
    salting = json.loads((tmp_path / "out" / "_salting.json").read_text())
    assert len(salting["left"]) == len(salting["right"]) == 1
    assert_results_equal(
        job.read(),
        run_sql(tables_dir, get_reference_sql(HitAndRunMatches, "hit_and_run_matches")),
    )
