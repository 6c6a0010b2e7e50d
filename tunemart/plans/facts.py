"""Incremental fact table loads and repair of facts with late-arriving song records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.functions.events import SONG_KEY_COLUMNS
from tunemart.operators.joins import lookup_join, versioned_lookup_join
from tunemart.operators.ranking import number_rows
from tunemart.plans.batches import Batch
from tunemart.plans.star import key_by_song, fact_columns, select_songplays
from tunemart.schema import LOAD_DATE, SONGPLAYS, Field, text
from tunemart.storage.table import StoredTable

BATCHED_SONGPLAYS = SONGPLAYS.extended(
    SONGPLAYS.name, bookkeeping=(Field("load_month", "date"),)
)

# Unmatched facts retain their join key (artist, song) and are stored in a separate partition,
# so a repair only has to read and rewrite that partition.
_PENDING = "waiting"
REPAIRABLE_SONGPLAYS = SONGPLAYS.extended(
    SONGPLAYS.name,
    bookkeeping=(text("artist"), text("song"), LOAD_DATE, Field("days_waited", "int")),
    section_by=f"if(artist IS NULL OR song IS NULL, 'settled', '{_PENDING}')",
)


def append_facts(table: StoredTable, batch: Batch, catalogue: DataFrame) -> None:
    """Append a batch to a `BATCHED_SONGPLAYS` table, assigning keys above the current maximum."""
    if batch.load_id not in table.load_ids():
        facts = select_songplays(batch.rows, catalogue)
        table.append(facts.withColumn("load_month", F.lit(batch.day)), batch.load_id)


def with_contiguous_keys(facts: DataFrame, first_key: int = 0) -> DataFrame:
    """Add consecutive, time-ordered surrogate keys to valid facts, for consumers that need no gaps.

    Unlike table-generated identity keys, these are deterministic, at the cost of a global sort.
    A table stores them unchanged and generates subsequent keys above them.
    """
    numbered_df = number_rows(facts, facts.columns, SONGPLAYS.identity)
    surrogate_key = (F.col(SONGPLAYS.identity) + first_key).alias(SONGPLAYS.identity)
    return numbered_df.select(surrogate_key, *facts.columns)


def build_facts_as_of_load_date(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Build `REPAIRABLE_SONGPLAYS` rows, joining each event to the catalogue as of its load date."""
    songs = key_by_song(
        catalogue, "song_id", "artist_id", F.col("load_date").alias("known_since")
    )
    joined_df = versioned_lookup_join(
        events, songs, SONG_KEY_COLUMNS, as_of=("load_date", "known_since")
    )
    return _clear_matched_song_keys(
        joined_df.select(*fact_columns(), *SONG_KEY_COLUMNS, "load_date")
    )


def repair_facts(table: StoredTable, catalogue: DataFrame) -> None:
    """Match each pending fact to the earliest catalogue record for its song, if one now exists.

    Exactly one record is selected per song, which preserves the table's row count and keys.
    """
    sortable_record = F.struct(
        "load_date", F.col("song_id").isNull(), "song_id", "artist_id"
    )
    songs = key_by_song(catalogue, sortable_record.alias("record"))
    earliest_df = songs.groupBy(*SONG_KEY_COLUMNS).agg(F.min("record").alias("record"))
    pending_df = table.read(sections=[_PENDING], bookkeeping=True)
    repaired_df = lookup_join(pending_df, earliest_df, SONG_KEY_COLUMNS).withColumns(
        {
            "song_id": F.col("record.song_id"),
            "artist_id": F.col("record.artist_id"),
            "days_waited": F.datediff("record.load_date", "load_date"),
        }
    )
    table.append(
        _clear_matched_song_keys(repaired_df.drop("record")), replacing=[_PENDING]
    )


def _clear_matched_song_keys(facts: DataFrame) -> DataFrame:
    is_unmatched = F.col("artist_id").isNull()
    return facts.withColumns(
        {name: F.when(is_unmatched, F.col(name)) for name in SONG_KEY_COLUMNS}
    )
