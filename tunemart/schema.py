"""Table definitions: columns, constraints and physical layout.

Warehouse schemas are never inferred. Loads cast to these types, writes enforce these constraints,
and audits use the same definitions to predict what a write will reject.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Field:
    """A column definition.

    `data_type` is a Spark SQL type name; `max_bytes` is the maximum string length in UTF-8 bytes.
    """

    name: str
    data_type: str
    max_bytes: int | None = None
    required: bool = False


@dataclass(frozen=True)
class TableSpec:
    """The schema and physical layout of a table.

    Attributes:
        fields: The data columns, in order.
        bookkeeping: Metadata columns stored with the data but returned only on request.
        primary_key: An informational constraint that is audited but never enforced.
        identity: A column populated with unique surrogate keys when an insert omits it.
        distribute_by: The bucketing column. Tables bucketed by the same column join without
            a shuffle.
        replicated: Marks a dimension that is broadcast in joins as long as it is small enough.
        sort_by: The sort order within each file, which enables row group skipping. Without
            buckets or partitions, the files of a load also cover non-overlapping ranges.
        section_by: A SQL expression that splits the table into partitions (sections) that can be
            read and overwritten independently. It must have low cardinality, e.g. dates or
            shard numbers.
        revised_by: The merge-on-read key, which must determine the partition. Changes are appended
            as new revisions or tombstones, and readers see only the latest for each key.
    """

    name: str
    fields: tuple[Field, ...]
    bookkeeping: tuple[Field, ...] = ()
    primary_key: str | None = None
    identity: str | None = None
    distribute_by: str | None = None
    replicated: bool = False
    sort_by: tuple[str, ...] = ()
    section_by: str | None = None
    revised_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def stored_fields(self) -> tuple[Field, ...]:
        return (
            self.fields
            + self.bookkeeping
            + (REVISION_FIELDS if self.revised_by else ())
        )

    def pick(self, *names: str) -> tuple[Field, ...]:
        """Return the named fields, for reuse in another table definition."""
        fields_by_name = {field.name: field for field in self.stored_fields}
        return tuple(fields_by_name[name] for name in names)

    def extended(self, name: str, *fields: Field, **overrides) -> TableSpec:
        """Return a copy of this spec with a new name, extra fields and any attribute overrides."""
        return replace(self, name=name, fields=self.fields + fields, **overrides)

    @classmethod
    def from_dict(cls, spec_dict: dict) -> TableSpec:
        """Deserialise a spec from the output of `dataclasses.asdict`."""
        nested = {
            "fields": tuple(Field(**field) for field in spec_dict["fields"]),
            "bookkeeping": tuple(Field(**field) for field in spec_dict["bookkeeping"]),
            "sort_by": tuple(spec_dict["sort_by"]),
            "revised_by": tuple(spec_dict.get("revised_by", ())),
        }
        return cls(**spec_dict | nested)


def to_ddl(fields: tuple[Field, ...]) -> str:
    """Format fields as a DDL schema string for Spark readers and CREATE TABLE."""
    return ", ".join(f"`{field.name}` {field.data_type}" for field in fields)


def text(name: str, max_bytes: int | None = None, required: bool = False) -> Field:
    return Field(name, "string", max_bytes, required)


def counter_fields(*names: str) -> tuple[Field, ...]:
    return tuple(Field(name, "bigint") for name in names)


WHOLE_NUMBER = "decimal(18,0)"
TIMESTAMP = "timestamp_ntz"

LOAD_DATE = Field("load_date", "date")
LINEAGE_FIELDS = (text("file_path"), Field("line_no", "bigint"))
REVISION_FIELDS = (Field("revision", "bigint"), Field("is_removed", "boolean"))
# Monthly partitioning. The partition value is the first day of the month, e.g. '2024-11-01'.
BY_MONTH = "trunc(date(start_time), 'month')"

# The seven warehouse tables: column names, types, byte limits, keys and layouts.
EVENT_STAGING = TableSpec(
    "log_events_staging",
    (
        text("artist", 500),
        text("auth", 25, required=True),
        text("first_name", 100),
        text("gender", 10),
        Field("item_in_session", "int"),
        text("last_name", 100),
        Field("length", WHOLE_NUMBER),
        text("level", 10),
        text("location", 250),
        text("method", 10),
        text("page", 50),
        Field("registration", "bigint"),
        Field("session_id", "bigint"),
        text("song", 500),
        Field("status", "int"),
        Field("ts", TIMESTAMP),
        text("user_agent", 250),
        Field("user_id", "bigint"),
    ),
    bookkeeping=(LOAD_DATE, *LINEAGE_FIELDS),
)

SONG_STAGING = TableSpec(
    "songs_staging",
    (
        Field("num_songs", "int", required=True),
        text("artist_id", 30, required=True),
        Field("artist_latitude", WHOLE_NUMBER),
        Field("artist_longitude", WHOLE_NUMBER),
        text("artist_location", 500),
        text("artist_name", 500, required=True),
        text("song_id", 30),
        text("title", 500, required=True),
        Field("duration", WHOLE_NUMBER, required=True),
        Field("year", "int"),
    ),
    bookkeeping=(LOAD_DATE, *LINEAGE_FIELDS),
)

SONGPLAYS = TableSpec(
    "songplays",
    (
        Field("songplay_id", "bigint", required=True),
        Field("start_time", TIMESTAMP, required=True),
        Field("user_id", "bigint", required=True),
        text("level", 10),
        text("song_id", 30),
        text("artist_id", 30),
        Field("session_id", "bigint"),
        text("location", 250),
        text("user_agent", 250),
    ),
    primary_key="songplay_id",
    identity="songplay_id",
    distribute_by="start_time",
    sort_by=("user_id",),
    section_by=BY_MONTH,
)

USERS = TableSpec(
    "users",
    (
        Field("user_id", "bigint", required=True),
        text("first_name", 100, required=True),
        text("last_name", 100, required=True),
        text("gender", 10, required=True),
        text("level", 10, required=True),
    ),
    primary_key="user_id",
    replicated=True,
    sort_by=("user_id",),
)

SONGS = TableSpec(
    "songs",
    (
        text("song_id", 30, required=True),
        text("title", 100, required=True),
        text("artist_id", 30, required=True),
        Field("year", "int"),
        Field("duration", WHOLE_NUMBER, required=True),
    ),
    primary_key="song_id",
    replicated=True,
    sort_by=("song_id",),
)

ARTISTS = TableSpec(
    "artists",
    (
        text("artist_id", 30, required=True),
        text("name", 100, required=True),
        text("location", 100),
        Field("latitude", WHOLE_NUMBER),
        Field("longitude", WHOLE_NUMBER),
    ),
    primary_key="artist_id",
    replicated=True,
    sort_by=("artist_id",),
)

TIME = TableSpec(
    "time",
    (
        Field("start_time", TIMESTAMP, required=True),
        Field("hour", "int"),
        Field("day", "int"),
        Field("week", "int"),
        text("month", 256),
        Field("year", "int"),
        text("weekday", 256),
    ),
    primary_key="start_time",
    distribute_by="start_time",
    sort_by=("start_time",),
    section_by=BY_MONTH,
)

STAGING_TABLES = (EVENT_STAGING, SONG_STAGING)
STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
WAREHOUSE_TABLES = STAGING_TABLES + STAR_TABLES
