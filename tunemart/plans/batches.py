"""Splits staged rows into incremental batches, by month or by daily cutoff."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.functions.calendar import month_start
from tunemart.operators.frames import union_all
from tunemart.storage.table import StoredTable


class Batch(NamedTuple):
    """Staged rows that are applied together.

    Batches are ordered by `day`. Together with the last staging load read, it forms the load id
    used to detect retries.
    """

    day: date
    rows: DataFrame
    last_staged: str | None = None

    @property
    def load_id(self) -> str:
        return (
            str(self.day)
            if self.last_staged is None
            else f"{self.day}+{self.last_staged}"
        )


def get_pending_batch(
    day: date, staging: StoredTable, applied_ids: Sequence[str]
) -> Batch:
    """Return the rows delivered up to `day` that no batch in `applied_ids` has processed.

    These are the rows after the watermark in loads already read, plus rows of any date in loads
    staged since. If staging has been rebuilt in the meantime, its data up to the watermark is
    assumed to be unchanged.
    """
    staged_ids = [load.load_id for load in staging.manifest.loads if load.sections]
    df = staging.read(bookkeeping=True)
    if checkpoints := [
        load_id.split("+", 1) for load_id in applied_ids if "+" in load_id
    ]:
        watermark = date.fromisoformat(checkpoints[-1][0])
        last_read_id = checkpoints[-1][1]
        cursors = ["", *staged_ids]
        unread_ids = (
            staged_ids[cursors.index(last_read_id) :] if last_read_id in cursors else []
        )
        is_closed_day = F.col("load_date") <= F.lit(watermark)
        late_df = staging.read(loads=set(unread_ids), bookkeeping=True).filter(
            is_closed_day
        )
        day = max(day, watermark)
        df = df.filter(~is_closed_day).union(late_df)
    return Batch(
        day,
        df.filter(F.col("load_date") <= F.lit(day)),
        staged_ids[-1] if staged_ids else "",
    )


def list_load_months(*staged_dfs: DataFrame) -> list[date]:
    """Return the first day of each month in which any input was loaded, in ascending order."""
    months = union_all(
        df.select(month_start("load_date").alias("month")) for df in staged_dfs
    )
    return sorted(month for (month,) in months.distinct().collect())


def filter_by_load_month(df: DataFrame, month: date) -> DataFrame:
    """Return the rows staged in `month`, using a range filter that allows Parquet data skipping."""
    return df.filter(F.col("load_date").between(F.lit(month), F.last_day(F.lit(month))))


def monthly_batches(df: DataFrame) -> Iterator[Batch]:
    return (
        Batch(month, filter_by_load_month(df, month)) for month in list_load_months(df)
    )
