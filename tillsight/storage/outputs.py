"""A job's output directory, with one CSV or Parquet subdirectory per table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillsight.storage.files import Location
from tillsight.storage.run_log import log_event

# For compatibility with other tools: doubled quotes, untrimmed whitespace, microsecond timestamps.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
FORMAT_OPTIONS = {"csv": CSV_DIALECT, "parquet": {}}
# Nulls are written as empty fields and empty strings as "". The reader distinguishes them only if
# nullValue is non-empty, so a Unicode noncharacter is used as a sentinel.
READ_OPTIONS = {"csv": CSV_DIALECT | {"nullValue": "\ufdd0"}, "parquet": {}}


class OutputDirectory:
    """Writes tables in parallel, each to its own subdirectory, and reads them back."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "csv"):
        if file_format not in FORMAT_OPTIONS:
            choices = " or ".join(FORMAT_OPTIONS)
            raise ValueError(
                f"Unsupported output format {file_format!r}: choose {choices}"
            )
        self.spark = spark
        self.location = Location(spark, str(path))
        self.file_format = file_format

    def holds(self, name: str) -> bool:
        return (self.location / name).exists()

    def write(self, name: str, df: DataFrame) -> None:
        """Overwrite the table ``name``. Sort order is preserved across its part files."""
        path = (self.location / name).path
        df.write.save(
            path, self.file_format, "overwrite", **FORMAT_OPTIONS[self.file_format]
        )

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the table ``name``, preserving values exactly as written."""
        path = (self.location / name).path
        options = READ_OPTIONS[self.file_format]
        return self.spark.read.load(path, self.file_format, schema, **options)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and return a DataFrame backed by the written files."""
        self.write(name, df)
        log_event(logging.INFO, f"Saved {name} in {self.location.path}", "saved", name)
        return self.read(name, df.schema)

    def write_document(self, name: str, text: str) -> None:
        """Write the UTF-8 text file ``name``, overwriting it if it exists."""
        (self.location / name).write_text(text)
        log_event(logging.INFO, f"Saved {name} in {self.location.path}", "saved", name)
