"""Track completed loads so that a restarted catch-up or backfill can skip them."""

from collections.abc import Iterable, Iterator
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.schemas import columns
from hooplake.sources.tables import TableSpec, as_read
from hooplake.sources.warehouse import AUDIT, Warehouse

DateRange = tuple[date, date]

LOAD_LOG = TableSpec(
    AUDIT,
    "load_log",
    columns("job string, load_run int, first_date date, last_date date"),
)

_DAY = timedelta(days=1)


class LoadLog:
    """Log of the game date ranges that a job has completed, with one row per batch."""

    def __init__(self, warehouse: Warehouse, job: str):
        self._table = warehouse.table(LOAD_LOG)
        self._job = job
        self._finished = [
            (run.first_date, run.last_date) for run in self.runs().collect()
        ]

    def runs(self) -> DataFrame:
        """Return the job's completed batches, numbered from 1."""
        return self._table.read().filter(F.col("job") == self._job)

    def outstanding(
        self, first: date, last: date, batch_days: int | None = None
    ) -> list[DateRange]:
        """Return the pending parts of a range in date order, in batches of at most `batch_days` days."""
        if batch_days is not None and batch_days < 1:
            raise ValueError("A batch takes at least one day")
        return [
            batch
            for gap in _find_missing_ranges(first, last, self._finished)
            for batch in _split_date_range(*gap, batch_days)
        ]

    def record(self, first: date, last: date) -> None:
        """Mark a batch as completed. Call this only after the batch's write has been committed."""
        self._finished.append((first, last))
        values = zip(LOAD_LOG.columns, (self._job, len(self._finished), first, last))
        one_row = self._table.spark.range(0, 1, numPartitions=1)
        self._table.append(
            one_row.select(*(F.lit(value).alias(name) for name, value in values)),
            as_read,
        )


def _find_missing_ranges(
    first: date, last: date, completed_ranges: Iterable[DateRange]
) -> Iterator[DateRange]:
    for start, end in sorted(completed_ranges):
        if first < start and first <= last:
            yield first, min(start - _DAY, last)
        first = max(first, end + _DAY)
    if first <= last:
        yield first, last


def _split_date_range(
    first: date, last: date, batch_days: int | None
) -> Iterator[DateRange]:
    while batch_days and (last - first).days >= batch_days:
        yield first, first + (batch_days - 1) * _DAY
        first += batch_days * _DAY
    yield first, last
