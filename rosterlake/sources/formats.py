"""Read and write tables with explicit schemas in the supported file formats."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Reader and writer options that make every value round-trip losslessly.
FORMAT_OPTIONS: dict[str, dict[str, str]] = {
    "parquet": {},
    "csv": {
        "header": "true",
        "multiLine": "true",
        "lineSep": "\n",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": _TIME_FORMAT,
    },
    "json": {"timestampNTZFormat": _TIME_FORMAT},
    "text": {},
}

# CSV stores null as an empty field and the empty string as "". The reader distinguishes them only
# if nullValue is set to something else, so use a Unicode noncharacter as the sentinel.
_READ_OPTIONS = {"nullValue": "\uffff"}

# By default, a file stream ignores files over a week older than the newest, dropping late arrivals.
_STREAM_OPTIONS = {"maxFileAge": "36500d"}


@dataclass(frozen=True)
class Table:
    """The schema and file format of a stored table. Extra columns in its files are ignored."""

    schema: StructType
    file_format: str = "parquet"

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a new folder, failing if ``path`` already exists."""
        df.write.save(path, self.file_format, **FORMAT_OPTIONS[self.file_format])

    def scan(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        """Read ``paths``. With no paths, return an empty DataFrame that the optimizer can prune."""
        if not paths:
            return spark.createDataFrame([], self.schema).limit(0)
        options = FORMAT_OPTIONS[self.file_format] | _READ_OPTIONS
        return spark.read.load(paths, self.file_format, self.schema, **options)

    def stream(
        self, spark: SparkSession, path: str, max_files_per_trigger: int | None = None
    ) -> DataFrame:
        """Stream existing and new files from ``path``, oldest first."""
        options = FORMAT_OPTIONS[self.file_format] | _READ_OPTIONS | _STREAM_OPTIONS
        if max_files_per_trigger:
            options["maxFilesPerTrigger"] = str(max_files_per_trigger)
        # The streaming file source accepts a single file only if the path is a glob pattern.
        parent, separator, name = path.rpartition("/")
        glob_pattern = f"{parent}{separator}{{{name}}}"
        return spark.readStream.load(
            glob_pattern, self.file_format, self.schema, **options
        )
