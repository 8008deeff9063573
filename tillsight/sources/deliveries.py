"""CSV ingestion: validate the header of each delivered file, then read the accepted files.

Applying a schema by position to a file with a different column order silently puts values in the
wrong columns, so a file is read only if its header lists the declared columns in order. Lines are
parsed independently, so a large file can be split across tasks and a malformed quote corrupts only
one row. Only files with line breaks inside quoted fields must be read by a single task.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    get,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    split,
    translate,
    when,
)

from tillsight.operators.joins import lookup
from tillsight.sources.csv_fields import (
    EXPORT_TYPE_PATTERNS,
    PLAIN_TYPE_PATTERNS,
    closes_quoted_field,
    has_odd_quotes,
    opens_quoted_field,
    split_fields,
    parse_field,
)
from tillsight.sources.datasets import LINE_ARCHIVE, Dataset, MissingColumnsError
from tillsight.storage.run_log import log_event
from tillsight.storage.scratch import ScratchTable

log = logging.getLogger(__name__)


class RefusedDeliveryError(ValueError):
    """Raised when a delivery contains data but all of its files are rejected."""


@dataclass(frozen=True)
class Delivery:
    """The text files delivered for a dataset.

    ``files`` holds each file's ``file_name``, ``header``, ``data_lines`` count and ``spans_lines``
    flag. ``lines`` holds the ``file_name`` and ``line_text`` of every data line. ``whole_records``
    holds the ``file_name`` and ``fields`` of every record and is used only for multiline files.

    ``files`` is aggregated in two stages. The first only counts, with candidate headers in the
    grouping key, because aggregating a string directly would make Spark sort all the lines.
    """

    dataset: Dataset
    files: DataFrame
    lines: DataFrame
    spellings: Mapping[str, str]
    whole_records: DataFrame | None = None

    @classmethod
    def from_archive(cls, df: DataFrame, dataset: Dataset) -> Delivery:
        """Build a delivery from a line archive, requiring exact headers and canonical formats."""
        df = LINE_ARCHIVE.conform(df)
        is_header = col("line_no") == 1
        is_data = ~is_header & (col("line_text") != "")
        files_df = (
            df.groupBy("file_name", when(is_header, col("line_text")).alias("header"))
            .agg(count_if(is_data).alias("data_lines"))
            .groupBy("file_name")
            .agg(
                F.min("header").alias("header"), F.sum("data_lines").alias("data_lines")
            )
            .withColumn("spans_lines", lit(False))
        )
        return cls(
            dataset, files_df, df.filter(is_data).drop("line_no"), PLAIN_TYPE_PATTERNS
        )

    @classmethod
    def from_files(cls, spark: SparkSession, path: str, dataset: Dataset) -> Delivery:
        """Build a delivery from CSV files exported by this library or other tools.

        Headers may be quoted and may have extra trailing columns, which are dropped. A first line
        with no required column name is not treated as a header. The declared header is skipped
        wherever it appears, so exports can be concatenated.
        """
        line = col("value")
        has_required_column = reduce(or_, map(line.contains, dataset.required))
        header = when(has_required_column, translate(line, '"', ""))
        is_expected_header = concat(header, lit(",")).startswith(
            f"{dataset.csv_header},"
        )
        is_first_block = col("_metadata.file_block_start") == 0
        lines_df = spark.read.text(path).select(
            col("_metadata.file_path").alias("file_name"),
            line.alias("line_text"),
            when(is_expected_header, dataset.csv_header)
            .otherwise(header)
            .alias("header"),
            when(is_first_block, monotonically_increasing_id()).alias("place"),
            ((line != "") & ~is_expected_header.eqNullSafe(True)).alias("is_data"),
        )
        data_df = lines_df.filter("is_data").select("file_name", "line_text")
        records_df = _read_multiline_records(spark, path, dataset)
        return cls(
            dataset,
            _summarize_files(lines_df),
            data_df,
            EXPORT_TYPE_PATTERNS,
            records_df,
        )

    def verdicts(self) -> DataFrame:
        """Return one row per file with its validation ``status`` and missing required columns."""
        return self._judged().drop("spans_lines")

    def _judged(self) -> DataFrame:
        header_columns = coalesce(split("header", ","), array())
        missing_columns = array_except(
            lit(sorted(self.dataset.required)), header_columns
        )
        status = (
            when(~col("file_name").endswith(".csv"), "unsupported_format")
            .when(size(missing_columns) > 0, "missing_columns")
            .when(col("header") == self.dataset.csv_header, "ok")
            .otherwise("header_mismatch")
        )
        return self.files.select(
            lit(self.dataset.name).alias("dataset"),
            "file_name",
            status.alias("status"),
            array_join(missing_columns, ",").alias("missing_columns"),
            "data_lines",
            "spans_lines",
        )

    @cached_property
    def _exceptions(self) -> ScratchTable:
        """Scratch table of rejected and multiline files. Retained if any file was rejected."""
        table = ScratchTable(
            self._judged(),
            keep=_is_refused() | col("spans_lines"),
            fewest_missing=F.min("missing_columns"),
            accepted=count_if(~_is_refused()),
            refused=count_if(_is_refused()),
            spanning=count_if(~_is_refused() & col("spans_lines")),
        )
        if table.metrics["refused"]:
            table.retain()
            for file in table.rows.filter(_is_refused()).toLocalIterator():
                message = f"Refused {file.dataset} file {file.file_name}: {file.status}"
                log_event(logging.WARNING, message, "refused_file", file.file_name)
            log.warning("The refused files are listed in %s", table.path)
        return table

    def require_readable(self) -> Delivery:
        """Raise if the delivery contains files but all of them are rejected."""
        metrics = self._exceptions.metrics
        if metrics["fewest_missing"]:
            raise MissingColumnsError(
                self.dataset.name, metrics["fewest_missing"].split(",")
            )
        if metrics["refused"] and not metrics["accepted"]:
            raise RefusedDeliveryError(
                f"No {self.dataset.name} file is a .csv that starts with {self.dataset.csv_header}"
            )
        return self

    def records(self) -> DataFrame:
        """Return ``file_name`` and the declared columns for each record in the accepted files."""
        parsed_columns = [
            self._value(index, dtype).alias(name)
            for index, (name, dtype) in enumerate(self.dataset.types.items())
        ]
        return self._accepted_fields().select("file_name", *parsed_columns)

    def damage(self) -> DataFrame:
        """Count the parse errors that ``records`` silently tolerates, by file and error type."""
        fields = col("fields")
        expected_count = len(self.dataset.types)
        errors = [
            when(fields.isNull(), "broken_quotes")
            .when(size(fields) < expected_count, "too_few_fields")
            .when(size(fields) > expected_count, "too_many_fields")
        ]
        for index, (name, dtype) in enumerate(self.dataset.types.items()):
            if dtype != "string":
                is_unparseable = (get(fields, index) != "") & self._value(
                    index, dtype
                ).isNull()
                errors.append(when(is_unparseable, f"unreadable_{name}"))
        return (
            self._accepted_fields()
            .select("file_name", explode(array(*errors)).alias("fault"))
            .dropna()
            .groupBy(lit(self.dataset.name).alias("dataset"), "file_name", "fault")
            .agg(count("*").alias("line_count"))
        )

    def _value(self, index: int, dtype: str) -> Column:
        return parse_field(col("fields"), index, dtype, self.spellings)

    def _accepted_fields(self) -> DataFrame:
        """Return the raw ``fields`` of each record in the accepted files."""
        exceptions_df = self._exceptions.rows
        lines_df = lookup(
            self.lines, exceptions_df.select("file_name"), "file_name", "left_anti"
        )
        # The generator blocks predicate pushdown, which would re-split the line for every filter.
        fields = explode_outer(array(split_fields(col("line_text"))))
        fields_df = lines_df.select("file_name", fields.alias("fields"))
        if not self._exceptions.metrics["spanning"]:
            return fields_df
        # Literal names let Spark prune all other files. The driver already holds the file listing.
        multiline_files = [
            row.file_name for row in exceptions_df.filter(~_is_refused()).collect()
        ]
        return fields_df.union(
            self.whole_records.filter(col("file_name").isin(multiline_files))
        )


def _is_refused() -> Column:
    return col("status") != "ok"


def _summarize_files(lines_df: DataFrame) -> DataFrame:
    """Aggregate lines into the per-file summary used as ``Delivery.files``.

    A multiline record has an odd number of quotes on its first and last lines. If a file's
    odd-quote lines do not pair up this way, they are malformed and the file is read line by line.
    """
    line = col("line_text")
    is_unbalanced = has_odd_quotes(line)
    odd_count = F.sum("odd")
    data_line_count = F.sum(col("count") * col("is_data").cast("int"))
    pairs = least(F.sum("opening"), F.sum("closing"))
    return (
        lines_df.groupBy("file_name", "is_data", "header")
        .agg(
            F.min("place").alias("place"),
            count("*").alias("count"),
            count_if(is_unbalanced).alias("odd"),
            count_if(is_unbalanced & opens_quoted_field(line)).alias("opening"),
            count_if(is_unbalanced & closes_quoted_field(line)).alias("closing"),
        )
        .groupBy("file_name")
        .agg(
            min_by("header", "place").alias("header"),
            (data_line_count - min_by("is_data", "place").cast("int")).alias(
                "data_lines"
            ),
            ((odd_count > 0) & (odd_count % 2 == 0) & (2 * pairs >= odd_count)).alias(
                "spans_lines"
            ),
        )
    )


def _read_multiline_records(
    spark: SparkSession, path: str, dataset: Dataset
) -> DataFrame:
    """Read the fields of every record as strings, using Spark's multiline CSV reader."""
    string_schema = ", ".join(f"{name} string" for name in dataset.columns)
    df = spark.read.csv(
        path, string_schema, header=True, multiLine=True, escape='"'
    ).select(
        col("_metadata.file_path").alias("file_name"),
        array(*dataset.columns).alias("fields"),
    )
    return df.filter(col("fields") != lit(dataset.columns))
