"""Helpers for running the library's NumPy code in Spark tasks."""

from collections.abc import Callable
from functools import cache
from importlib.resources import files
from io import BytesIO
from pathlib import Path
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tillsight.llm.frames import text_or_empty
from tillsight.llm.words import split_into_slices
from tillsight.storage.files import ManagedFolder
from tillsight.storage.scratch import shared_folder


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute this library as a zip so that executors can import it without installing it."""
    package = files("tillsight")
    if not isinstance(package, Path):
        return  # Imported from an archive, which --py-files has already distributed.
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.write(module, module.relative_to(package.parent))
    folder = ManagedFolder(shared_folder(spark), "library")
    archive_path = folder.location / f"{folder.name}.zip"
    archive_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path.uri)


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to the text column as an Arrow UDF, a few megabytes at a time.

    The UDF is marked nondeterministic only to stop the optimizer from inlining it into a filter
    and evaluating it twice.
    """
    ship_library(spark)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(batch) for batch in split_into_slices(texts)])

    return arrow_udf(apply, return_type).asNondeterministic()(text_or_empty())
