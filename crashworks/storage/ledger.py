"""Sequentially numbered commit log of a job's completed steps."""

from typing import Any

from pyspark.sql import SparkSession

from crashworks.storage.files import write_json_atomic, read_json

# Compaction intervals: each complete span of this many entries is also written to one summary file.
SUMMARY_SPANS = (4_096, 64)


class CommitLog:
    """An append-only, single-writer log of JSON entries stored in ``folder``.

    Summary files limit startup reads to about 150 files, even after 100,000 entries.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._entries: list[dict[str, Any]] = []

    def entries(self) -> list[dict[str, Any]]:
        """Return all entries, oldest first. Each has a 1-based sequence ``number``."""
        while next_entries := self._following(len(self._entries)):
            self._entries += next_entries
        return list(self._entries)

    def record(self, number: int, **fields: Any) -> dict[str, Any]:
        """Append entry ``number``. Raises ``FileExistsError`` if another writer has already committed that number."""
        entry = {"number": number, **fields}
        write_json_atomic(self._spark, self._path(number), entry)
        for span in self.spans_ending_at(number):
            write_json_atomic(
                self._spark,
                self._summary_path(number, span),
                self.entries()[number - span : number],
            )
        return entry

    @staticmethod
    def spans_ending_at(number: int) -> list[int]:
        """Return the lengths of the summary spans that end at entry ``number``, longest first."""
        return [span for span in SUMMARY_SPANS if number % span == 0]

    def _following(self, number: int) -> list[dict[str, Any]]:
        """Read the largest batch of entries after ``number`` that is available in a single file.

        If an interrupted run left a summary unwritten, fall back to a smaller summary or a single entry.
        """
        for span in self.spans_ending_at(number):
            if summary := read_json(
                self._spark, self._summary_path(number + span, span)
            ):
                return summary
        entry = read_json(self._spark, self._path(number + 1))
        return [entry] if entry else []

    def _summary_path(self, last_number: int, span: int) -> str:
        return f"{self._folder}/summaries/{last_number - span + 1:010d}-{last_number:010d}.json"

    def _path(self, number: int) -> str:
        return f"{self._folder}/{number:010d}.json"
