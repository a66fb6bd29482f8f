"""Load and validate the report job configuration."""

from collections.abc import Mapping
from dataclasses import MISSING, dataclass, field, fields
from pathlib import Path
from urllib.parse import urlparse

import yaml
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from crashworks.jobs.report_layouts import REPORTS
from crashworks.schemas import MAIN_TABLES
from crashworks.storage.files import read_bytes


class ConfigError(ValueError):
    """Raised when the configuration is unreadable or invalid."""


@dataclass(frozen=True)
class ReportConfig:
    """Where the report job reads and writes, and what it computes. ``conf/reports.yaml`` explains each field."""

    input_path: str
    output_path: str
    files: Mapping[str, str]
    semantics: str = "published"
    titles: Mapping[int, str] = field(default_factory=dict)
    infer_schema: bool = False
    multi_line: bool | None = None
    max_defects: int | None = None
    parallel_reports: int = 10

    def __post_init__(self) -> None:
        if not isinstance(self.files, Mapping) or not isinstance(self.titles, Mapping):
            raise ConfigError("files and titles must be mappings")
        if missing_tables := [
            table for table in MAIN_TABLES if not self.files.get(table)
        ]:
            raise ConfigError(f"files has no entry for: {', '.join(missing_tables)}")
        if not self.input_path or not self.output_path:
            raise ConfigError("input_path and output_path must not be empty")
        if self.semantics not in REPORTS:
            raise ConfigError(
                f"semantics must be one of {', '.join(REPORTS)}, not {self.semantics!r}"
            )
        if invalid_numbers := [
            number for number in self.titles if number not in range(1, 11)
        ]:
            raise ConfigError(
                f"titles are given by report number, 1 to 10, not by {invalid_numbers[0]!r}"
            )
        if self.max_defects is not None and (
            not isinstance(self.max_defects, int) or self.max_defects < 0
        ):
            raise ConfigError(
                "max_defects must be a number from 0, or empty for no limit"
            )
        if not isinstance(self.parallel_reports, int) or self.parallel_reports < 1:
            raise ConfigError("parallel_reports must be a positive number")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ReportConfig":
        """Load a YAML config from a local path, or from a URI on any file system available to the cluster."""
        try:
            settings = yaml.safe_load(
                read_bytes(spark, path)
                if urlparse(path).scheme
                else Path(path).read_bytes()
            )
        except (OSError, Py4JJavaError, yaml.YAMLError) as error:
            raise ConfigError(
                f"Cannot read the configuration {path}: {error}"
            ) from error
        if not isinstance(settings, dict):
            raise ConfigError(f"{path} must hold a mapping of settings")
        config_fields = {f.name: f for f in fields(cls)}
        if unknown_keys := sorted(map(str, settings.keys() - config_fields.keys())):
            raise ConfigError(f"{path} has unknown settings: {', '.join(unknown_keys)}")
        required_keys = [
            name
            for name, f in config_fields.items()
            if f.default is f.default_factory is MISSING
        ]
        if missing_keys := [name for name in required_keys if name not in settings]:
            raise ConfigError(f"{path} lacks the settings: {', '.join(missing_keys)}")
        return cls(**settings)
