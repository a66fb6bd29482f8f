"""The report job: read the four CSV extracts, run the ten analyses and write a text report for each."""

import logging
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashworks.jobs.report_config import ReportConfig
from crashworks.jobs.report_layouts import MAKE_TOTALS_QUERIES, REPORTS
from crashworks.plans.make_totals import make_totals
from crashworks.schemas import MAIN_TABLES
from crashworks.session import run_concurrently
from crashworks.sinks.text_reports import read_reports
from crashworks.sources.csv_tables import (
    Extract,
    InputError,
    extract_version,
    open_extracts,
)
from crashworks.storage.files import (
    file_sizes,
    write_json_atomic,
    read_bytes,
    read_json,
)
from crashworks.storage.ledger import CommitLog
from crashworks.storage.outputs import claim_output
from crashworks.storage.scratch import ScratchTable, reopen_scratch_table

logger = logging.getLogger(__name__)

_FOLDER = "analytics_{}"
_COMPLETION_MARKER = "_FINISHED.json"
_MAX_LOG_BYTES = 16 * 1024
_TOTALS = "make_totals"


class ReportJob:
    """Writes the directories ``analytics_1`` to ``analytics_10`` under the configured output path.

    Each attempt is numbered in a commit log. A report is complete once it has a completion marker that
    identifies the attempt and matches the report's files. The marker is written last, so an interrupted
    run never leaves a partial report that appears complete.

    Parsing the extracts costs more than any analysis, so an interrupted attempt leaves its staged
    tables in the checkpoint directory. A resumed run locates them through the commit log.
    """

    def __init__(self, spark: SparkSession, config: ReportConfig):
        self._spark = spark
        self._config = config
        self._reports = REPORTS[config.semantics]
        self._starts = CommitLog(spark, f"{config.output_path}/_starts")

    def run(self, resume: bool = False) -> list[int]:
        """Write the reports, overwriting existing ones, and return the report numbers written.

        With ``resume``, skip reports completed by the latest run, provided that the
        settings and input files are unchanged.
        """
        attempts = self._starts.entries()
        attempt = len(attempts) + 1
        is_resuming = (
            resume
            and bool(attempts)
            and attempts[-1]["basis"] == self._basis(self._input_versions())
        )
        first_attempt = attempts[-1]["first_attempt"] if is_resuming else attempt
        finished = self.finished_reports() if is_resuming else {}
        pending = [
            number
            for number in self._reports
            if finished.get(number, 0) < first_attempt
        ]
        if not pending:
            logger.info("All reports are finished already.")
            return []

        table_metadata = dict(attempts[-1].get("parsed", {})) if is_resuming else {}
        restored = self._inherit(table_metadata)
        extracts = self._open_extracts(
            [table for table in MAIN_TABLES if table not in restored]
        )
        with ExitStack() as stack:
            tasks = [
                partial(self._stage, table, extract, stack)
                for table, extract in extracts.items()
            ]
            staged = {}
            for table, result in zip(extracts, run_concurrently(self._spark, tasks)):
                staged[table], table_metadata[table] = result
            for number in pending:
                claim_output(
                    self._spark, self._config.output_path, _FOLDER.format(number)
                )
            fingerprint = self._basis(
                {table: table_metadata[table]["version"] for table in MAIN_TABLES}
            )
            self._starts.record(
                attempt,
                first_attempt=first_attempt,
                basis=fingerprint,
                parsed=table_metadata,
            )
            logger.info("Start %d writes the reports %s.", attempt, pending)
            try:
                self._store_reports(
                    pending,
                    restored | {table: staged[table].frame for table in staged},
                    attempt,
                )
            except BaseException:
                for table, scratch in staged.items():
                    scratch.keep()
                    logger.warning(
                        "%s stays in %s for a restart.",
                        table,
                        table_metadata[table]["stored"]["path"],
                    )
                raise
        for table in restored:
            logger.info(
                "%s is no longer needed and may be removed.",
                table_metadata[table]["stored"]["path"],
            )
        return pending

    def store_report(
        self, number: int, tables: Mapping[str, DataFrame], attempt: int
    ) -> None:
        """Compute and write one report, mark it complete and log a preview."""
        report = self._reports[number]
        path = self._path(number)
        if _TOTALS in tables:
            result_df = MAKE_TOTALS_QUERIES[report.analysis](tables[_TOTALS])
        else:
            result_df = report.analysis(self._spark, tables)
        report.layout.write(result_df, path, self._title(number))
        sizes = file_sizes(self._spark, path)
        write_json_atomic(
            self._spark,
            f"{path}/{_COMPLETION_MARKER}",
            {"attempt": attempt, "files": sizes},
        )

        preview = read_bytes(
            self._spark,
            f"{path}/{next(name for name in sizes if sizes[name])}",
            _MAX_LOG_BYTES,
        )
        suffix = (
            "" if len(preview) == sum(sizes.values()) else f"\n(continued in {path})"
        )
        logger.info(
            "Report %d: %s%s",
            number,
            preview.decode(errors="ignore").rstrip("\n"),
            suffix,
        )

    def finished_reports(self) -> dict[int, int]:
        """Map each completed report's number to the attempt that wrote it."""
        markers = {
            number: read_json(self._spark, f"{self._path(number)}/{_COMPLETION_MARKER}")
            for number in self._reports
        }
        return {
            number: marker["attempt"]
            for number, marker in markers.items()
            if marker and marker["files"] == file_sizes(self._spark, self._path(number))
        }

    def stored_lines(self) -> DataFrame:
        """Return the lines of completed reports as ``report``, ``line_nbr``, ``line_text`` and ``attempt``."""
        finished = self.finished_reports()
        report_nbr = F.substring_index("folder", "_", -1).cast("int")
        attempts = F.lit([finished.get(number, 0) for number in self._reports])
        return read_reports(
            self._spark, [self._path(number) for number in finished]
        ).select(
            report_nbr.alias("report"),
            "line_nbr",
            "line_text",
            F.element_at(attempts, report_nbr).alias("attempt"),
        )

    def _store_reports(
        self, numbers: list[int], tables: Mapping[str, DataFrame], attempt: int
    ) -> None:
        """Write reports concurrently, grouping those that can share a join into a single task."""
        tasks = {
            number: partial(self.store_report, number, tables, attempt)
            for number in numbers
        }
        grouped_numbers = [
            number
            for number in numbers
            if self._reports[number].analysis in MAKE_TOTALS_QUERIES
        ]
        if len(grouped_numbers) > 1:
            others = {
                number: task
                for number, task in tasks.items()
                if number not in grouped_numbers
            }
            tasks = {
                grouped_numbers[0]: partial(
                    self._store_from_totals, grouped_numbers, tables, attempt
                ),
                **others,
            }
        run_concurrently(
            self._spark, list(tasks.values()), self._config.parallel_reports
        )

    def _store_from_totals(
        self, numbers: list[int], tables: Mapping[str, DataFrame], attempt: int
    ) -> None:
        with ScratchTable(
            make_totals(tables["units"], tables["primary_person"], tables["charges"]),
            _TOTALS,
        ) as totals:
            tasks = [
                partial(self.store_report, number, {_TOTALS: totals.frame}, attempt)
                for number in numbers
            ]
            run_concurrently(self._spark, tasks, self._config.parallel_reports)

    def _inherit(
        self, table_metadata: Mapping[str, Mapping[str, Any]]
    ) -> dict[str, DataFrame]:
        """Restore the tables staged by earlier attempts, skipping any that are no longer intact."""
        tables = {}
        for table, metadata in table_metadata.items():
            if (
                df := reopen_scratch_table(self._spark, metadata["stored"])
            ) is not None:
                self._account(table, metadata["rows"], metadata["defects"])
                tables[table] = df
        return tables

    def _stage(
        self, table: str, extract: Extract, stack: ExitStack
    ) -> tuple[ScratchTable, dict[str, Any]]:
        """Parse an extract once so analyses can prune columns. Return the staged table and its commit log metadata."""
        staged, defects = extract.stage()
        stack.enter_context(staged)
        self._account(table, staged.rows, defects)
        return staged, {
            "version": extract.version,
            "rows": staged.rows,
            "defects": defects,
            "stored": staged.handle(),
        }

    def _account(self, table: str, row_count: int, defects: Mapping[str, int]) -> None:
        summary = f"Read {row_count} records of {table}: " + ", ".join(
            f"{n} {kind}" for kind, n in defects.items()
        )
        logger.log(
            logging.WARNING if any(defects.values()) else logging.INFO, "%s", summary
        )
        if (
            self._config.max_defects is not None
            and sum(defects.values()) > self._config.max_defects
        ):
            raise InputError(
                f"{summary}. max_defects allows {self._config.max_defects}."
            )

    def _open_extracts(self, tables: Sequence[str]) -> dict[str, Extract]:
        config = self._config
        return open_extracts(
            self._spark,
            config.input_path,
            {table: config.files[table] for table in tables},
            infer=config.infer_schema,
            multi_line=config.multi_line,
            optional=["unit_nbr"] if config.semantics == "published" else [],
        )

    def _input_versions(self) -> dict[str, str]:
        paths = {
            table: f"{self._config.input_path}/{self._config.files[table]}"
            for table in MAIN_TABLES
        }
        tasks = [
            partial(extract_version, self._spark, path, table)
            for table, path in paths.items()
        ]
        return dict(zip(paths, run_concurrently(self._spark, tasks)))

    def _basis(self, input_versions: dict[str, str]) -> dict[str, Any]:
        """Return the run fingerprint: all settings and input versions that determine report content."""
        config = self._config
        return {
            "semantics": config.semantics,
            "titles": [self._title(number) for number in self._reports],
            "infer_schema": config.infer_schema,
            "multi_line": config.multi_line,
            "inputs": input_versions,
        }

    def _title(self, number: int) -> str:
        return self._config.titles.get(number, self._reports[number].title)

    def _path(self, number: int) -> str:
        return f"{self._config.output_path}/{_FOLDER.format(number)}"
