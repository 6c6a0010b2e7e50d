"""Update tables by rewriting sections (copy-on-write) or appending revisions (merge-on-read)."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.operators.frames import union_all
from tunemart.storage.manifest import Load
from tunemart.storage.revisions import get_latest_revisions
from tunemart.storage.scratch import materialize, scratch_scope
from tunemart.storage.table import StoredTable

LOADS_PER_MERGE = 8


def shard_by(key: str, num_shards: int) -> str:
    """Return a `section_by` expression that hash-partitions keys into `num_shards` sections."""
    return f"pmod(xxhash64({key}), {num_shards})"


def merge(
    table: StoredTable,
    changes_df: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    load_id: str | None = None,
) -> None:
    """Replace the affected sections with `merge_fn(existing rows, changes_df)` in one commit."""
    if load_id in table.load_ids():
        return
    if not table.sections():
        table.append(merge_fn(table.read(), changes_df), load_id)
        return
    with scratch_scope(changes_df.sparkSession):
        changes_df = materialize(changes_df, "changes")
        affected = table.sections_of(changes_df)
        table.append(
            merge_fn(table.read(sections=affected), changes_df),
            load_id,
            replacing=affected,
        )


def upsert(table: StoredTable, rows: DataFrame, load_id: str | None = None) -> None:
    """Insert rows with new primary keys and overwrite rows with existing ones."""

    def overwrite_by_key(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return union_all(
            [
                existing_df.join(changes_df, table.spec.primary_key, "left_anti"),
                changes_df,
            ]
        )

    merge(table, rows, overwrite_by_key, load_id)


def revise(table: StoredTable, rows: DataFrame, load_id: str | None = None) -> None:
    """Append a new revision for each key in `rows`. Rows with `is_removed` set are tombstones."""
    if "is_removed" not in rows.columns:
        rows = rows.withColumn("is_removed", F.lit(False))
    table.append(rows.withColumn("revision", F.lit(table.manifest.version)), load_id)
    merge_small_loads(table)


def write_row_changes(
    table: StoredTable, old_df: DataFrame, new_df: DataFrame, load_id: str
) -> None:
    """Write only the diff from `old_df` to `new_df`. The revision key must cover all columns."""
    tagged_dfs = [
        old_df.withColumn("is_old", F.lit(True)),
        new_df.withColumn("is_old", F.lit(False)),
    ]
    comparison_df = (
        union_all(tagged_dfs)
        .groupBy(*table.spec.columns)
        .agg(
            F.bool_and("is_old").alias("is_removed"),
            F.bool_or("is_old").alias("was_there"),
        )
    )
    revise(
        table,
        comparison_df.filter("is_removed OR NOT was_there").drop("was_there"),
        load_id,
    )


def merge_small_loads(table: StoredTable) -> None:
    """Run tiered compaction to keep reads efficient on a table with one load per micro-batch.

    Once a section has `LOADS_PER_MERGE` loads at one level, they are merged into one load at the
    next level. Both rewrites per row and loads per section therefore grow only logarithmically.
    """
    for level in count():
        level_loads = [load for load in table.manifest.loads if load.level == level]
        if not (
            sections := _find_sections_with_min_loads(level_loads, LOADS_PER_MERGE)
        ):
            return
        revisions_df = table.read_all_revisions(
            sections=sections, loads={load.load_id for load in level_loads}
        )
        table.append(
            get_latest_revisions(revisions_df, table.spec),
            replacing=sections,
            of_level=level,
        )


def compact(table: StoredTable) -> None:
    """Rewrite sections that span multiple loads into a small number of sorted files.

    Preserves rows, identity keys, quarantined rows, explicit load ids and all other sections.
    """
    if sections := _find_sections_with_min_loads(table.manifest.loads, 2):
        table.append(
            table.read(sections=sections, bookkeeping=True), replacing=sections
        )


def _find_sections_with_min_loads(loads: Iterable[Load], min_loads: int) -> list[str]:
    load_counts = Counter(section for load in loads for section in load.sections)
    return [
        section for section, num_loads in load_counts.items() if num_loads >= min_loads
    ]
