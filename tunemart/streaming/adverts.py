"""Attribute views of the plans page to preceding adverts in the same session."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.functions.calendar import epoch_slot
from tunemart.functions.events import filter_not_null
from tunemart.operators.joins import lookup_join
from tunemart.schema import TIMESTAMP, Field, TableSpec, text
from tunemart.storage.merge import merge_small_loads, write_row_changes
from tunemart.storage.revisions import get_current_rows
from tunemart.storage.scratch import materialize
from tunemart.storage.warehouse import Warehouse
from tunemart.streaming.runner import StreamJob

ADVERT_PAGE, RESPONSE_PAGE = "Advert", "Plans"
RESPONSE_MINUTES = 10

ADVERT_EVENTS = TableSpec(
    "advert_events",
    (Field("session_id", "bigint"), Field("ts", TIMESTAMP), text("page")),
    sort_by=("session_id",),
    section_by="date(ts)",
)

ADVERT_RESPONSES = TableSpec(
    "advert_responses",
    (
        Field("session_id", "bigint"),
        Field("advert_ts", TIMESTAMP),
        Field("response_ts", TIMESTAMP),
    ),
    sort_by=("session_id",),
    section_by="date(advert_ts)",
    revised_by=("session_id", "advert_ts", "response_ts"),
)


def advert_responses(warehouse: Warehouse, events: DataFrame) -> StreamJob:
    """Build a job that maintains a left join of adverts to their responses.

    Spark's stream-stream outer join requires a watermark and cannot retract rows, so both event
    types are stored in a table instead. Each micro-batch rejoins only the adverts in the sessions
    and time slots it affects, and writes only the changed rows.
    """
    event_table = warehouse.create(ADVERT_EVENTS)
    table = warehouse.create(ADVERT_RESPONSES)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        new_df = materialize(batch_df.distinct(), "adverts")
        event_table.append(new_df, load_id)
        days = _include_adjacent_days(event_table.sections_of(new_df), -1)
        nearby_df = _filter_to_nearby_slots(
            event_table.read(sections=_include_adjacent_days(days, +1)),
            "ts",
            new_df,
            [-1, 0, 1],
        )
        existing_df, matched_df = (
            _filter_to_nearby_slots(responses_df, "advert_ts", new_df, [-1, 0])
            for responses_df in (
                table.read_all_revisions(sections=days),
                match_responses(nearby_df),
            )
        )
        write_row_changes(
            table, get_current_rows(existing_df, ADVERT_RESPONSES), matched_df, load_id
        )
        merge_small_loads(event_table)

    stream_df = filter_not_null(events, "session_id", "ts").filter(
        F.col("page").isin(ADVERT_PAGE, RESPONSE_PAGE)
    )
    return StreamJob(
        "adverts", stream_df.select(*ADVERT_EVENTS.columns), table, process_batch
    )


def match_responses(events: DataFrame) -> DataFrame:
    """Left join each distinct advert to the same session's responses in the next ten minutes.

    The range join is binned: a response is compared only with adverts in the same or previous
    ten-minute slot, so one very long session costs no more than many short ones.
    """
    slot = epoch_slot("ts", RESPONSE_MINUTES)
    page = F.col("page")
    distinct_df = events.select(*ADVERT_EVENTS.columns).distinct()
    adverts_df = distinct_df.filter(page == ADVERT_PAGE).withColumn("slot", slot)
    responses_df = distinct_df.filter(page == RESPONSE_PAGE).withColumn(
        "slot", F.explode(F.array(slot, slot - 1))
    )
    join_condition = F.expr(
        f"""advert.session_id = response.session_id AND advert.slot = response.slot
        AND response.ts BETWEEN advert.ts AND advert.ts + INTERVAL {RESPONSE_MINUTES} MINUTES"""
    )
    return (
        adverts_df.alias("advert")
        .join(responses_df.alias("response"), join_condition, "left")
        .selectExpr(
            "advert.session_id", "advert.ts AS advert_ts", "response.ts AS response_ts"
        )
    )


def _filter_to_nearby_slots(
    df: DataFrame, ts_col: str, new_df: DataFrame, offsets: list[int]
) -> DataFrame:
    """Keep rows at one of the given slot `offsets` from a new event in the same session."""
    slots = F.array(
        *(epoch_slot("ts", RESPONSE_MINUTES) + offset for offset in offsets)
    )
    keys_df = new_df.select("session_id", F.explode(slots).alias("slot"))
    slotted_df = df.withColumn("slot", epoch_slot(ts_col, RESPONSE_MINUTES))
    join_keys = ["session_id", "slot"]
    return lookup_join(
        slotted_df, keys_df.distinct(), join_keys, "left_semi", skew_of=keys_df
    ).drop("slot")


def _include_adjacent_days(days: Iterable[str], step: int) -> set[str]:
    ordinals = {
        date.fromisoformat(day).toordinal() + offset
        for day in days
        for offset in (0, step)
    }
    return {
        str(date.fromordinal(n)) for n in ordinals if 1 <= n <= date.max.toordinal()
    }
