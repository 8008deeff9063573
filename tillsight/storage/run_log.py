"""A structured run log saved alongside a job's output, for manual review or querying as a table.

The log is a UTF-8 JSON Lines file on any file system that Spark supports.
"""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tillsight.storage.files import Location

log = logging.getLogger(__name__)

RECORD_DDL = "time timestamp, level string, message string, event string, subject string, row_count bigint"

_current_log: ContextVar["RunLog | None"] = ContextVar("run_log", default=None)


def log_event(
    level: int, message: str, event: str, subject: str, row_count: int | None = None
) -> None:
    """Log a job event. The active run log records it regardless of the logging configuration."""
    if run_log := _current_log.get():
        run_log.add(level, message, event=event, subject=subject, row_count=row_count)
    log.log(level, "%s", message, extra={"is_event": True})


class RunLog(logging.Handler):
    """Buffers the library's log records for one run, ignoring other runs in the same process."""

    def __init__(self, location: Location):
        super().__init__(logging.INFO)
        self.location = location
        self._lines: list[str] = []

    def add(self, level: int, message: str, **fields: object) -> None:
        time = datetime.now(UTC).isoformat(timespec="milliseconds")
        entry = {
            "time": time,
            "level": logging.getLevelName(level),
            "message": message,
            **fields,
        }
        self._lines.append(json.dumps(entry, ensure_ascii=False))

    def emit(self, record: logging.LogRecord) -> None:
        if _current_log.get() is self and not hasattr(record, "is_event"):
            self.add(record.levelno, self.format(record))

    @contextmanager
    def listening(self) -> Iterator[None]:
        """Capture a block's log records in memory without writing the log file."""
        library_logger = logging.getLogger("tillsight")
        if not library_logger.isEnabledFor(logging.INFO):
            library_logger.setLevel(logging.INFO)
        token = _current_log.set(self)
        library_logger.addHandler(self)
        try:
            yield
        finally:
            library_logger.removeHandler(self)
            _current_log.reset(token)

    @contextmanager
    def recording(self) -> Iterator[None]:
        """Capture a block's log records and any uncaught exception, then write the full log."""
        with self.listening():
            try:
                yield
            except Exception:
                log.exception("The job has stopped")
                raise
            finally:
                self.location.write_text("".join(f"{line}\n" for line in self._lines))

    def read(self) -> DataFrame:
        """Read the saved log as a DataFrame with the ``RECORD_DDL`` schema."""
        return self.location.spark.read.json(self.location.path, RECORD_DDL)
