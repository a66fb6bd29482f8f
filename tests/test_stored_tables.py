"""Tests for jobs that write tables: reruns, out-of-order loads and failures before commit."""

import random
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import functions as F

from crashworks.cli import main
from crashworks.definitions import get_reference_sql
from crashworks.jobs.crash_table import crash_summary
from crashworks.jobs.current_units import CurrentUnits, backfill_current_units
from crashworks.jobs.make_casualties import MakeCasualties, backfill_make_casualties
from crashworks.jobs.person_history import PersonHistory, backfill_person_history
from crashworks.jobs.validation import validate_persons
from crashworks.operators.key_ranges import build_range_filter
from crashworks.plans.summaries import crash_records
from crashworks.sources.tables import read_table
from crashworks.storage import ledger
from crashworks.storage.ledger import CommitLog
from crashworks.storage.loads import TransactionalTables
from crashworks.storage.outputs import OutputError
from crashworks.storage.scratch import ScratchTable, scratch_scope, shared_root
from tests.support import (
    assert_results_equal,
    timestamp_at,
    frame,
    read_records,
    rows,
    rows_scanned,
    run_sql,
    stopped_before_commit,
    make_table_df,
    write_tables,
)


def test_crash_table_is_partitioned_by_utc_month_and_overwritten(
    spark, awkward, tmp_path
):
    assert_results_equal(
        crash_summary(spark, awkward, output=str(tmp_path)),
        run_sql(awkward, get_reference_sql(crash_records)),
    )
    small_tables = write_tables(
        tmp_path / "few",
        units=[{"crash_id": 1, "crash_ts": timestamp_at(minutes=1)}],
        damages=[{"crash_id": 2}],
    )
    assert crash_summary(spark, small_tables, output=str(tmp_path)).count() == 2
    partitions = sorted(
        path.name for path in tmp_path.glob("crash_summary/crash_month=*")
    )
    assert partitions == ["crash_month=2024-01", "crash_month=undated"]


def test_job_refuses_to_overwrite_unmanaged_directory(spark, empty, tmp_path):
    notes_file = tmp_path / "crash_summary" / "notes.txt"
    notes_file.parent.mkdir()
    notes_file.write_text("keep")
    with pytest.raises(OutputError):
        crash_summary(spark, empty, output=str(tmp_path))
    assert notes_file.read_text() == "keep"


def test_union_of_accepted_and_quarantined_persons_equals_input(
    spark, awkward, sample_tables, tmp_path
):
    for tables_dir in (sample_tables, awkward):
        validate_persons(spark, tables_dir, output=str(tmp_path))
    accepted_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/persons_{status}")
        for status in ("accepted", "quarantined")
    )
    assert rows(accepted_df.union(quarantined_df.drop("reasons"))) == rows(
        read_table(spark, awkward, "primary_person")
    )


def test_current_units_are_independent_of_load_boundaries(spark, awkward, tmp_path):
    units = read_records(awkward, "units")
    random.Random(2).shuffle(units)
    current_units = CurrentUnits(spark, str(tmp_path))
    for start, end in [
        (0, 300),
        (300, 320),
        (320, 320),
        (320, 670),
        (300, 320),
        (670, 690),
        (690, None),
    ]:
        current_units.apply(
            f"{start}-{end}", make_table_df(spark, "units", units[start:end])
        )
    assert len(list(tmp_path.glob("snapshot/*"))) == 2
    assert len(list(tmp_path.glob("patch/*"))) == 4
    assert_results_equal(
        current_units.read(),
        run_sql(awkward, get_reference_sql(backfill_current_units)),
    )
    assert_results_equal(
        current_units.quarantined(),
        run_sql(awkward, "FROM units WHERE crash_id IS NULL OR unit_nbr IS NULL"),
    )


def test_interrupted_upsert_preserves_previous_state_until_retried(spark, tmp_path):
    def upsert(day):
        unit = {
            "crash_id": 1,
            "unit_nbr": 1,
            "veh_make_id": f"day {day}",
            "received_ts": timestamp_at(days=day),
        }
        tables_dir = write_tables(
            tmp_path / f"in-{day}", units=[unit, {"crash_id": day}]
        )
        main(
            [
                "upsert-units",
                "--tables",
                tables_dir,
                "--output",
                str(tmp_path / "out"),
                "--load-id",
                str(day),
            ]
        )

    def read_state():
        current_units = CurrentUnits(spark, str(tmp_path / "out"))
        return (
            rows(current_units.read().select("veh_make_id")),
            current_units.quarantined().count(),
        )

    upsert(1)
    with stopped_before_commit():
        upsert(2)
    assert read_state() == ([("day 1",)], 1)
    upsert(2)
    assert read_state() == ([("day 2",)], 2)


def test_refresh_is_idempotent_and_does_not_reread_previous_input(
    spark, awkward, tmp_path
):
    units = read_records(awkward, "units")
    persons = read_records(awkward, "primary_person")
    for load_index in range(3):
        # Each load overwrites the previous load's input.
        tables_dir = write_tables(
            tmp_path / "in",
            units=units[load_index::3],
            primary_person=persons[load_index::3],
        )
        command = [
            "refresh-casualties",
            "--tables",
            tables_dir,
            "--output",
            str(tmp_path / "out"),
            "--load-id",
            str(load_index),
        ]
        with stopped_before_commit():
            main(command)
        assert main(command) == main(command) == 0
    final_df = (
        MakeCasualties(spark, str(tmp_path / "out")).history().filter("load_nbr = 3")
    )
    assert_results_equal(
        final_df,
        run_sql(
            awkward,
            f"FROM ({get_reference_sql(backfill_make_casualties)}) WHERE load_nbr = 3",
        ),
    )


def test_small_load_avoids_full_scan_of_stored_casualties(spark, tmp_path):
    def make_load(crash_ids_df):
        columns = {
            "veh_make_id": F.lit("A"),
            "tot_injry_cnt": F.lit(1),
            "death_cnt": F.lit(1),
        }
        return [crash_ids_df.toDF("crash_id").withColumns(columns)] * 2

    casualties = MakeCasualties(spark, str(tmp_path))
    casualties.apply("large", *make_load(spark.range(1_500_000, numPartitions=2)))
    small_load = make_load(spark.range(5, 1_500_000, 1_400_000))
    assert (
        rows_scanned(spark, lambda: casualties.apply("small", *small_load))
        < 3_000_000 / 4
    )
    assert rows(casualties.history()) == [
        (1, "A", 1_500_000, 3_000_000),
        (2, "A", 1_500_006, 3_000_012),
    ]


def test_range_filter_covers_all_keys_and_excludes_largest_gaps(spark):
    keys = [-(2**63), 0, 5, 2**62, 2**63 - 1]
    range_filter = build_range_filter(
        frame(spark, "id long", [(key,) for key in [*keys, None]]), "id", max_ranges=3
    )
    candidates_df = frame(
        spark, "id long", [(key,) for key in [*keys, -1, 6, 2**62 + 1]]
    )
    assert rows(candidates_df.filter(range_filter)) == [
        (key,) for key in sorted([*keys, 6])
    ]
    assert (
        rows(
            candidates_df.filter(build_range_filter(frame(spark, "id long", []), "id"))
        )
        == []
    )


def test_late_correction_turns_resent_record_into_new_version(spark, tmp_path):
    def make_person(day, age):
        return {
            "crash_id": 1,
            "unit_nbr": 1,
            "prsn_age": age,
            "received_ts": timestamp_at(days=day),
        }

    def apply_load(load_id, *persons):
        tables_dir = write_tables(tmp_path / "in", primary_person=persons)
        main(
            [
                "track-persons",
                "--tables",
                tables_dir,
                "--output",
                str(tmp_path / "out"),
                "--load-id",
                load_id,
            ]
        )
        return rows(
            history.read().select("version", "valid_from", "valid_to", "prsn_age")
        )

    history = PersonHistory(spark, str(tmp_path / "out"))
    assert apply_load(
        "first",
        make_person(1, 30),
        make_person(1, None),
        make_person(3, 30),
        {"crash_id": 1},
    ) == [(1, timestamp_at(days=1), None, 30)]
    with stopped_before_commit():
        apply_load("late", make_person(2, None))
    expected_versions = [
        (1, timestamp_at(days=1), timestamp_at(days=2), 30),
        (2, timestamp_at(days=2), timestamp_at(days=3), None),
        (3, timestamp_at(days=3), None, 30),
    ]
    assert (
        apply_load("late", make_person(2, None))
        == apply_load("late", make_person(2, None))
        == expected_versions
    )
    assert rows(history.as_of(timestamp_at(days=2)).select("version")) == [(2,)]
    assert history.quarantined().count() == 1


def test_person_history_is_independent_of_load_order_with_hot_key(
    spark, awkward, tmp_path
):
    rng = random.Random(3)
    hot_key_records = [
        {
            "crash_id": 5,
            "unit_nbr": 1,
            "prsn_age": int(rng.random() < 0.03),
            "received_ts": timestamp_at(minutes=3 * (n // 2)),
        }
        for n in range(12_000)
    ]
    persons = read_records(awkward, "primary_person") + hot_key_records
    rng.shuffle(persons)
    history = PersonHistory(spark, str(tmp_path / "out"))
    for load_index in range(2):
        history.apply(
            str(load_index),
            make_table_df(spark, "primary_person", persons[load_index::2]),
        )
    tables_dir = write_tables(tmp_path / "all", primary_person=persons)
    assert_results_equal(
        history.read(), run_sql(tables_dir, get_reference_sql(backfill_person_history))
    )


def test_small_loads_are_read_from_compacted_files(spark, tmp_path, monkeypatch):
    def open_tables():
        return TransactionalTables(
            spark, str(tmp_path), {"numbers": "id long"}, growing={"numbers": ["id"]}
        )

    monkeypatch.setattr(ledger, "SUMMARY_SPANS", (9, 3))
    for number in range(1, 14):
        load = open_tables().begin(str(number))
        load.write("numbers", spark.range(number, number + 1, numPartitions=1))
        load.commit()
    with mock.patch.object(
        ledger, "read_json", wraps=ledger.read_json
    ) as read_json_spy:
        numbers_df = open_tables().read("numbers")
    assert read_json_spy.call_count < 9
    assert {Path(file).parent.name for file in numbers_df.inputFiles()} == {
        "loads=1-9",
        "loads=10-12",
        "load=13",
    }
    assert rows(numbers_df) == [(number,) for number in range(1, 14)]
    assert rows(open_tables().read("numbers", after=4)) == [
        (number,) for number in range(5, 14)
    ]
    assert open_tables().begin("2") is None


def test_query_command_writes_result(spark, sample_tables, tmp_path, capsys):
    path_args = ["--tables", sample_tables, "--output", str(tmp_path)]
    assert main(["query", "top_plate_states", *path_args, "--set", "k=3"]) == 0
    assert spark.read.parquet(f"{tmp_path}/top_plate_states.parquet").count() == 3
    assert (
        main(["query", "top_plate_states", *path_args, "--set", "size=3"])
        == main(["query", "nothing", *path_args])
        == 2
    )
    assert main(["list"]) == 0
    assert "top_plate_states\n    The commonest plate states" in capsys.readouterr().out


def test_commit_log_entry_cannot_be_overwritten(spark, tmp_path):
    CommitLog(spark, str(tmp_path)).record(1, writer="first")
    with pytest.raises(FileExistsError):
        CommitLog(spark, str(tmp_path)).record(1, writer="second")
    assert CommitLog(spark, str(tmp_path)).entries() == [
        {"number": 1, "writer": "first"}
    ]


def test_scratch_tables_use_checkpoint_dir_and_are_removed_on_scope_exit(spark):
    outer_table = ScratchTable(spark.range(3), "earlier")
    with scratch_scope():
        scoped_table = ScratchTable(spark.range(5), "numbers")
        data_file = Path(scoped_table.frame.inputFiles()[0].removeprefix("file://"))
        assert scoped_table.rows == 5
        assert data_file.is_file() and data_file.is_relative_to(
            shared_root(spark).removeprefix("file:")
        )
    assert not data_file.parent.exists()
    assert outer_table.frame.count() == 3


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(cluster_session)
