"""Tests for reading CSV extracts and text lines, and writing ordered reports. Malformed lines are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from crashworks.cli import main
from crashworks.jobs.ingest import ExtractWarehouse
from crashworks.quality.extracts import csv_schema_report
from crashworks.session import temporary_settings
from crashworks.sinks.text_reports import read_report_set, write_report_set
from crashworks.sources.csv_tables import Extract, InputError, load_tables
from crashworks.sources.deliveries import Delivery
from crashworks.sources.tables import read_table
from crashworks.sources.text_lines import read_lines
from tests.support import executed_plan, frame, rows, rows_scanned, make_table_df
from tests.worked_example import EXTRACTS, write_extracts


def read_charges(spark, input_dir, text, **options):
    (input_dir / "c.csv").write_bytes(text.encode())
    return rows(
        load_tables(spark, str(input_dir), {"charges": "c.csv"}, **options)["charges"]
    )


def test_extract_resolves_columns_by_name_and_preserves_strings(spark, tmp_path):
    text = (
        '\ufeffCharge,DESK,unit_nbr,CRASH_ID\r\n"RAN ""STOP"", É",x,NA,4100000001\r\n'
    )
    text += ' 007 ,,2,1\r\nNA,,3000000000,\r\n"",,,2\r\n'
    assert read_charges(spark, tmp_path, text) == [
        (1, 2, " 007 "),
        (2, None, None),
        (4100000001, None, 'RAN "STOP", É'),
        (None, None, "NA"),
    ]


@pytest.mark.parametrize("infer", [False, True])
def test_parses_integral_decimals_and_preserves_strings_with_or_without_inference(
    spark, tmp_path, infer
):
    text = "CRASH_ID,UNIT_NBR,CHARGE\n1,1,007\n2,3,1.0\n3,1.0,2\n4,-1.00,3\n5,1.5,4\n4.100000001E9,2.,5\n"
    text += "9007199254740993.0,1e0,6\n"
    assert read_charges(spark, tmp_path, text, infer=infer) == [
        (1, 1, "007"),
        (2, 3, "1.0"),
        (3, 1, "2"),
        (4, -1, "3"),
        (5, None, "4"),
        (4100000001, 2, "5"),
        (9007199254740993, 1, "6"),
    ]


def test_schema_inference_keeps_extra_columns(spark, tmp_path):
    text = "CRASH_ID,Fine,UNIT_NBR,CHARGE\n1,2.5,1,x\n"
    assert read_charges(spark, tmp_path, text, infer=True) == [(1, 1, "x", 2.5)]


def test_extract_parses_each_file_with_its_own_header_and_counts_defects(
    spark, tmp_path
):
    files = {
        "plain [1].csv": "crash_id,damaged_property\n1,POLE\n2\n3,a,b\ncrash_id,damaged_property\nNA,SIGN\n",
        "turned.csv": 'DAMAGED_PROPERTY,DESK,CRASH_ID\n"two\n""whole"", good\nlines",x,4\n12" PIPE,x,5\n',
        "cut.csv": 'crash_id,damaged_property\n6,"FENCE, GA\n7,WALL\n8,"TREE\n',
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    extract = Extract(spark, str(tmp_path), "damages")
    staged_table, defects = extract.stage()
    assert rows(staged_table.frame) == rows(extract.records())
    assert rows(staged_table.frame) == [
        (1, "POLE"),
        (4, 'two\n"whole", good\nlines'),
        (5, '12" PIPE'),
        (6, "FENCE, GA"),
        (7, "WALL"),
        (8, "TREE"),
        (None, "SIGN"),
    ]
    assert extract.records().count() == 7
    assert defects == {
        "malformed lines": 3,
        "unclosed quotes": 2,
        "unreadable crash_id": 1,
    }


def test_schema_report_unquotes_headers(spark):
    files = {
        "a/damages.csv": ['"Crash_ID","a,b"', "007,1"],
        "b/damages.csv": ['crash_id,"damaged_property', "1,x"],
    }
    lines = [
        {"file_name": name, "line_nbr": line_nbr, "line_text": text}
        for name, content in files.items()
        for line_nbr, text in enumerate(content, 1)
    ]
    assert rows(
        csv_schema_report(
            spark, {"extract_lines": make_table_df(spark, "extract_lines", lines)}
        )
    ) == [
        ("a/damages.csv", "a,b", "extra", 2, "int", False),
        ("a/damages.csv", "crash_id", "present", 1, "int", True),
        ("a/damages.csv", "damaged_property", "missing", None, None, None),
        ("b/damages.csv", "crash_id", "missing", None, None, None),
        ("b/damages.csv", "damaged_property", "missing", None, None, None),
    ]


@pytest.mark.parametrize(
    "text", ["", "CRASH_ID,UNIT_NBR\n", "CRASH_ID,UNIT_NBR,CHARGE,charge\n"]
)
def test_extract_rejects_missing_or_duplicate_columns(spark, tmp_path, text):
    with pytest.raises(InputError, match="charge"):
        read_charges(spark, tmp_path, text)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [
        "" if number % 7 == 0 else f"line {number % 50}" for number in range(3_000)
    ]
    (tmp_path / "long.txt").write_text("\n".join(lines))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert rows(read_lines(spark, [str(tmp_path)]).drop("file_name")) == list(
            enumerate(lines, 1)
        )


def test_malformed_lines_are_rejected_with_reason(spark):
    long_text = '"",x' * 50_000
    header = "crash_id,damaged_property"
    raw_lines = [header, f'1,"{long_text}"', "", header, '2,"cut', '3,a"b', "4,a,b"]
    files = {"a/damages.csv": raw_lines, "b/damages.csv": ["crash_id", "5"]}
    lines = [
        {"file_name": name, "line_nbr": line_nbr, "line_text": text}
        for name, content in files.items()
        for line_nbr, text in enumerate(content, 1)
    ]
    delivery = Delivery(make_table_df(spark, "extract_lines", lines))
    assert rows(delivery.records("damages")) == [
        ("a/damages.csv", 2, 1, '",x' * 50_000, 0)
    ]
    assert [reason for *_, reason in rows(delivery.rejects())] == [
        "empty_line",
        "repeated_header",
        "bad_quoting",
        "bad_quoting",
        "wrong_field_count",
        "bad_header",
    ]


def test_records_are_unchanged_when_headers_exceed_broadcast_limit(spark, awkward):
    lines_df = read_table(spark, awkward, "extract_lines")
    assert (
        rows(Delivery(lines_df, broadcast_bytes=0).records("units"))
        == rows(Delivery(lines_df).records("units"))
        != []
    )


def test_reingesting_directory_loads_only_new_files(spark, tmp_path):
    command = [
        "ingest",
        "--deliveries",
        str(tmp_path / "in"),
        "--output",
        str(tmp_path / "out"),
    ]
    write_extracts(tmp_path / "in" / "monday")
    assert main(command) == 0
    write_extracts(
        tmp_path / "in" / "tuesday", charges=EXTRACTS["charges"] + "8,?,DWI\n9\n"
    )
    assert main(command) == main(command) == 0

    warehouse = ExtractWarehouse(spark, str(tmp_path / "out"))
    row_counts = {
        table: warehouse.read(table).count() for table in (*EXTRACTS, "files")
    }
    assert row_counts == {
        "units": 20,
        "primary_person": 18,
        "charges": 19,
        "damages": 14,
        "files": 8,
    }
    assert rows(warehouse.read("quarantine").drop("file_name")) == [
        (12, "9", "wrong_field_count")
    ]
    assert rows(
        warehouse.read("charges").filter("bad_numbers > 0").drop("file_name")
    ) == [(11, 8, None, "DWI", 1)]


def test_ingest_does_not_scan_loaded_files_and_splits_new_lines_once(
    spark, awkward, tmp_path
):
    warehouse = ExtractWarehouse(spark, str(tmp_path / "out"))
    input_dir = tmp_path / "in"
    write_extracts(
        input_dir / "monday", damages=EXTRACTS["damages"] + "1,POLE\n" * 20_000
    )
    assert warehouse.ingest_folder(str(input_dir)) == 4
    write_extracts(input_dir / "tuesday {100%}")
    assert rows_scanned(spark, lambda: warehouse.ingest_folder(str(input_dir))) < 1_000
    assert warehouse.read("files").count() == 8
    assert (
        executed_plan(
            Delivery(read_table(spark, awkward, "extract_lines")).outcomes()
        ).count("split(")
        == 1
    )


def test_report_files_are_split_by_report_length_and_overwritten(spark, tmp_path):
    def count_lines_per_file(report_name):
        return sorted(
            len(file.read_text().splitlines())
            for file in Path(path).glob(f"report={report_name}*/part-*")
        )

    path = str(tmp_path / "reports")
    for num_rows, expected in (
        (260, [251]),
        (261, [1, 251]),
        (3_000, [240, *[250] * 10, 251]),
    ):
        numbers_df = spark.range(num_rows).withColumn(
            "name", F.when(F.col("id") < 10, "few").otherwise("many")
        )
        with temporary_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            write_report_set(
                numbers_df,
                path,
                "name",
                "All {name}",
                "#{id}",
                [F.desc("id")],
                volume_rows=250,
            )
        assert (count_lines_per_file("few"), count_lines_per_file("many")) == (
            [11],
            expected,
        )
    report_rows = rows(read_report_set(spark, path).filter("name = 'many'"))
    assert [text for *_, text in report_rows] == [
        "All many:",
        *[f"#{number}" for number in range(2_999, 9, -1)],
    ]

    write_report_set(
        frame(spark, "name string, id string", [("São\n", "a\rb")]),
        path,
        "name",
        "{name}",
        "{id}",
        [],
    )
    assert rows(read_report_set(spark, path)) == [
        ("São\n", 1, "São\\n:"),
        ("São\n", 2, "a\rb"),
    ]
    assert [file.read_bytes() for file in Path(path).glob("report=*/part-*")] == [
        "São\\n:\na\rb\n".encode()
    ]
