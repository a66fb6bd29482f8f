"""Tests for the report job and its CLI: output formats, reruns, resuming and error messages."""

import logging
import os
from dataclasses import replace
from pathlib import Path

import pytest
import yaml

from crashworks.cli import main
from crashworks.jobs.report_config import ConfigError, ReportConfig
from crashworks.jobs.reports import ReportJob
from crashworks.sources.csv_tables import Extract, InputError, extract_version
from crashworks.storage.scratch import scratch_scope
from tests.support import rows
from tests.worked_example import EXTRACTS, FILES, write_extracts

TITLES = {number: f"R{{{number}}} 100%" for number in range(1, 11)}
EXPECTED_BODIES = {
    1: " 2\n",
    2: " 9\n",
    3: "\nFORD: 3\nHONDA: 1\nNA: 1\nTOYOTA: 1\n",
    4: " 2\n",
    5: " Texas: 5\n",
    6: "\nNA: 3\nTOYOTA: 2\nNone: 1\n",
    7: (
        "\nBody Style MOTORCYCLE: Ethnicity HISPANIC\nBody Style NA: Ethnicity HISPANIC"
        "\nBody Style PASSENGER CAR, 4-DOOR: Ethnicity HISPANIC\nBody Style PICKUP: Ethnicity HISPANIC"
        "\nBody Style VAN: Ethnicity ASIAN\nBody Style None: Ethnicity None\n"
    ),
    8: "\nZip Code 76010: 3 crashes\nZip Code 07030: 1 crashes\nZip Code 78521: 1 crashes\n",
    9: " 2\n",
    10: (
        "\nVehicle Make FORD: 5 offences\nVehicle Make TOYOTA: 4 offences"
        "\nVehicle Make HONDA: 1 offences\nVehicle Make None: 1 offences\n"
    ),
}
EXPECTED_REPORTS = {
    number: f"{TITLES[number]}:{body}" for number, body in EXPECTED_BODIES.items()
}


class FailingJob(ReportJob):
    def store_report(self, number, tables, attempt):
        if number > 6:
            raise ConnectionError
        super().store_report(number, tables, attempt)


@pytest.fixture
def config(tmp_path):
    return ReportConfig(
        write_extracts(tmp_path / "in"),
        str(tmp_path / "new" / "out"),
        FILES,
        titles=TITLES,
    )


@pytest.fixture
def scratch(tmp_path, monkeypatch):
    """Use an isolated checkpoint directory and return a function that lists its staged tables."""
    monkeypatch.setattr(
        "crashworks.storage.scratch.shared_root", lambda _: str(tmp_path / "scratch")
    )
    return lambda: sorted(tmp_path.glob("scratch/*/extract-*"))


@pytest.fixture
def opened(monkeypatch):
    """Record the table name each time an extract is opened for parsing."""
    opened_tables = []
    original_init = Extract.__init__

    def spy_init(self, spark, path, table, **options):
        opened_tables.append(table)
        original_init(self, spark, path, table, **options)

    monkeypatch.setattr(Extract, "__init__", spy_init)
    return opened_tables


def read_report_texts(config):
    report_dirs = {
        number: Path(config.output_path, f"analytics_{number}")
        for number in range(1, 11)
    }
    return {
        number: "".join(map(Path.read_text, sorted(path.glob("part-*"))))
        for number, path in report_dirs.items()
    }


def get_output_mtimes(config):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(config.output_path).rglob("*")
        if path.is_file()
    }


def test_cli_writes_and_logs_all_reports(spark, config, tmp_path, caplog):
    settings = {
        "input_path": config.input_path,
        "output_path": config.output_path,
        "titles": TITLES,
    }
    config_file = tmp_path / "reports.yaml"
    config_file.write_text(
        yaml.safe_dump({**settings, "files": {**FILES, "endorse": "never read.csv"}})
    )
    with caplog.at_level(logging.INFO, "crashworks"):
        assert main(["reports", "--config", str(config_file)]) == 0
    assert read_report_texts(config) == EXPECTED_REPORTS
    assert all(text.strip() in caplog.text for text in EXPECTED_REPORTS.values())


def test_rerun_on_empty_extracts_overwrites_reports(spark, config):
    ReportJob(spark, replace(config, semantics="documented")).run()
    assert (
        read_report_texts(config)[10]
        == f"{TITLES[10]}:\nVehicle Make FORD: 2 offences\n"
    )
    write_extracts(
        Path(config.input_path),
        **{table: text.splitlines()[0] for table, text in EXTRACTS.items()},
    )
    ReportJob(spark, config).run()
    assert read_report_texts(config) == {
        n: f"{title}:{' 0' if n in (1, 2, 4, 9) else ''}\n"
        for n, title in TITLES.items()
    }


def test_resume_writes_only_incomplete_reports(spark, config):
    with pytest.raises(ConnectionError):
        FailingJob(spark, config).run()
    mtimes_before_resume = get_output_mtimes(config)
    partial_report_dir = Path(config.output_path, "analytics_7")
    partial_report_dir.mkdir()
    (partial_report_dir / "part-00000.txt").write_text("Body Sty")

    job = ReportJob(spark, config)
    assert job.run(resume=True) == [7, 8, 9, 10]
    mtimes_after_resume = get_output_mtimes(config)
    assert mtimes_before_resume.items() <= mtimes_after_resume.items()
    assert rows(job.stored_lines()) == [
        (number, line_nbr, line, 1 if number <= 6 else 2)
        for number, text in EXPECTED_REPORTS.items()
        for line_nbr, line in enumerate(text.splitlines(), 1)
    ]
    assert job.run(resume=True) == []
    assert get_output_mtimes(config) == mtimes_after_resume

    next(Path(config.output_path, "analytics_3").glob("part-*")).write_text("cut short")
    assert job.run(resume=True) == [3]
    assert read_report_texts(config) == EXPECTED_REPORTS


def test_restarts_do_not_reparse_extracts(spark, config, opened):
    for resume in (False, True):
        with pytest.raises(ConnectionError), scratch_scope():
            FailingJob(spark, config).run(resume)
    assert ReportJob(spark, config).run(resume=True) == [7, 8, 9, 10]
    assert ReportJob(spark, config).run(resume=True) == []
    assert sorted(opened) == sorted(FILES)
    assert read_report_texts(config) == EXPECTED_REPORTS


def test_resume_restages_corrupt_table_and_removes_only_its_own_scratch_tables(
    spark, config, opened, scratch
):
    with pytest.raises(ConnectionError):
        FailingJob(spark, config).run()
    staged_dirs = scratch()
    assert len(staged_dirs) == len(opened) == 4
    next(staged_dirs[0].glob("part-*")).write_bytes(b"")
    assert ReportJob(spark, config).run(resume=True) == [7, 8, 9, 10]
    assert len(opened) == 5
    assert scratch() == staged_dirs
    assert read_report_texts(config) == EXPECTED_REPORTS


def test_resume_checks_previous_defects_against_current_limit(spark, config):
    # Append a synthetic truncated line.
    write_extracts(Path(config.input_path), damages=EXTRACTS["damages"] + "2\n")
    with pytest.raises(ConnectionError):
        FailingJob(spark, config).run()
    with pytest.raises(InputError, match="1 malformed lines.*max_defects"):
        ReportJob(spark, replace(config, max_defects=0)).run(resume=True)


def test_resume_ignores_staged_tables_when_input_changes(spark, config):
    with pytest.raises(ConnectionError):
        FailingJob(spark, config).run()
    Path(config.input_path, FILES["damages"]).write_text(
        EXTRACTS["damages"].splitlines()[0]
    )
    assert ReportJob(spark, config).run(resume=True) == list(range(1, 11))
    assert read_report_texts(config) == {**EXPECTED_REPORTS, 9: f"{TITLES[9]}: 0\n"}


def test_extract_version_matches_version_of_opened_extract(spark, tmp_path):
    files = {
        "a.csv": '\ncrash_id,damaged_property\n1,"two\nlines"\n \n',
        "b.csv": EXTRACTS["damages"],
        "c.csv": " \n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    assert (
        extract_version(spark, str(tmp_path), "damages")
        == Extract(spark, str(tmp_path), "damages").version
    )


def test_resume_rewrites_stale_reports_from_older_run_or_changed_input(spark, config):
    ReportJob(spark, config).run()
    with pytest.raises(ConnectionError):
        FailingJob(spark, config).run()
    assert ReportJob(spark, config).run(resume=True) == [7, 8, 9, 10]
    write_extracts(Path(config.input_path), damages=EXTRACTS["damages"] + "2,NONE\n")
    assert ReportJob(spark, config).run(resume=True) == list(range(1, 11))


def test_resume_detects_edit_with_same_size_and_mtime_in_input_directory(spark, config):
    csv_file = Path(config.input_path, "damages", "part.csv")
    csv_file.parent.mkdir()
    csv_file.write_text(EXTRACTS["damages"])
    config = replace(config, files={**FILES, "damages": "damages"})
    original_mtime = csv_file.stat().st_mtime_ns
    ReportJob(spark, config).run()
    csv_file.write_text(EXTRACTS["damages"].replace("NONE", "POLE"))
    os.utime(csv_file, ns=(original_mtime, original_mtime))
    assert ReportJob(spark, config).run(resume=True) == list(range(1, 11))


def test_defects_are_logged_and_fail_job_above_limit(spark, config, caplog):
    # Append two synthetic defects: a truncated line and an unparseable ID.
    write_extracts(Path(config.input_path), damages=EXTRACTS["damages"] + "2\n?,NONE\n")
    with pytest.raises(InputError, match="max_defects"):
        ReportJob(spark, replace(config, max_defects=1)).run()
    assert not Path(config.output_path).exists()
    with caplog.at_level(logging.INFO, "crashworks"):
        ReportJob(spark, replace(config, max_defects=2)).run()
    assert "1 malformed lines, 1 unreadable crash_id" in caplog.text
    assert "0 unreadable death_cnt, 0 unreadable tot_injry_cnt" in caplog.text
    assert read_report_texts(config) == EXPECTED_REPORTS


def test_invalid_input_fails_before_writing_output(spark, config):
    with pytest.raises(InputError, match="damages is missing"):
        ReportJob(
            spark, replace(config, files={**FILES, "damages": "absent.csv"})
        ).run()
    write_extracts(Path(config.input_path), charges="CRASH_ID,CHARGE\n1,SPEEDING\n")
    with pytest.raises(InputError, match="charges.csv.*unit_nbr"):
        ReportJob(spark, replace(config, semantics="documented")).run()
    assert not Path(config.output_path).exists()
    assert len(ReportJob(spark, config).run()) == 10


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"semantics": "loose"}, "semantics"),
        ({"files": {"units": "u.csv"}}, "primary_person"),
        ({"titles": {11: "Extra"}}, "titles"),
        ({"ouptut": "x"}, "ouptut"),
        ({"output_path": ""}, "output_path"),
    ],
)
def test_invalid_config_raises_descriptive_error(spark, tmp_path, change, complaint):
    config_file = tmp_path / "reports.yaml"
    config_file.write_text(
        yaml.safe_dump(
            {"input_path": "in", "output_path": "out", "files": FILES, **change}
        )
    )
    with pytest.raises(ConfigError, match=complaint):
        ReportConfig.load(spark, str(config_file))
    assert main(["reports", "--config", str(config_file)]) == 2


def test_example_config_loads_from_path_and_uri(spark):
    example_path = Path(__file__).resolve().parents[1] / "conf" / "reports.yaml"
    for location in (str(example_path), example_path.as_uri()):
        assert ReportConfig.load(spark, location).semantics == "published"
        with pytest.raises(ConfigError, match="Cannot read"):
            ReportConfig.load(spark, f"{location}.absent")
