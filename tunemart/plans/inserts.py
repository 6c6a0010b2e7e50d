"""Ordered, resumable inserts from staging into the five star tables, with one commit per table."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tunemart.operators.constraints import ConstraintViolation
from tunemart.operators.shorthand import DictionaryEncoding
from tunemart.plans.star import FACT_TEXT_COLUMNS, INSERTS, InsertStep
from tunemart.schema import SONGPLAYS, STAGING_TABLES
from tunemart.storage.table import StoredTable
from tunemart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def insert_star_tables(
    warehouse: Warehouse,
    events: DataFrame,
    catalogue: DataFrame,
    load_id: str | None = None,
    *,
    strict: bool = False,
    run_id: str | None = None,
) -> None:
    """Append the staged rows to each star table. A failure does not roll back earlier tables.

    Rerunning with the same `load_id` resumes the load, skipping tables that already committed it.
    With a new or omitted `load_id`, the same rows are appended again.
    """
    load_id = load_id or uuid.uuid4().hex
    for insert, table in _iter_pending_inserts(warehouse, load_id):
        _append(
            table,
            insert,
            events,
            catalogue,
            load_id=load_id,
            strict=strict,
            run_id=run_id,
        )


def insert_staged(
    warehouse: Warehouse,
    load_id: str | None = None,
    *,
    strict: bool = False,
    only_new: bool = False,
) -> None:
    """Load the star tables like `insert_star_tables`, reading from the warehouse's staging tables.

    Each commit records its source staging loads. With `only_new`, each table reads only the loads
    it has not yet processed; new events are still joined to the full catalogue.
    """
    load_id = load_id or uuid.uuid4().hex
    for insert, table in _iter_pending_inserts(warehouse, load_id):
        processed_ids = table.source_ids() if only_new else set()
        pending_ids = [
            source_id
            for source_id in warehouse.table(insert.source.name).load_ids()
            if source_id not in processed_ids
        ]
        if only_new and not pending_ids:
            log.info("nothing new is staged for %s", insert.spec.name)
            continue
        staged = (
            warehouse.table(spec.name).read(
                loads=set(pending_ids) if spec == insert.source else None
            )
            for spec in STAGING_TABLES
        )
        _append(
            table, insert, *staged, load_id=load_id, strict=strict, sources=pending_ids
        )


def _append(
    table: StoredTable,
    insert: InsertStep,
    events: DataFrame,
    catalogue: DataFrame,
    **options,
) -> None:
    encoding_options = {}
    if insert.spec == SONGPLAYS:
        encoding_options["shorthand"] = DictionaryEncoding.learn(
            events, FACT_TEXT_COLUMNS
        )
    table.append(
        insert.select(events, catalogue, **encoding_options),
        by_position=True,
        **encoding_options,
        **options,
    )


def _iter_pending_inserts(
    warehouse: Warehouse, load_id: str
) -> Iterator[tuple[InsertStep, StoredTable]]:
    """Yield the inserts not yet committed for `load_id` in order, logging each as it starts."""
    tables = [warehouse.create(insert.spec) for insert in INSERTS]
    for step, (insert, table) in enumerate(zip(INSERTS, tables), start=1):
        if load_id in table.load_ids():
            log.info(
                "load %s, step %d: %s is committed already",
                load_id,
                step,
                insert.spec.name,
            )
        else:
            log.info(
                "load %s, step %d: inserting into %s", load_id, step, insert.spec.name
            )
            yield insert, table


@dataclass(frozen=True)
class StepOutcome:
    """Result of one step of a strict-mode run: 'committed', 'failed' or 'skipped'."""

    step: int
    table_name: str
    status: str


def try_strict_inserts(
    warehouse: Warehouse, events: DataFrame, catalogue: DataFrame, load_id: str
) -> list[StepOutcome]:
    """Run the inserts in strict mode, logging a violation's table and column instead of raising."""
    failed_table = None
    try:
        insert_star_tables(warehouse, events, catalogue, load_id, strict=True)
    except ConstraintViolation as violation:
        log.warning("load %s stopped: %s", load_id, violation)
        failed_table = violation.table

    def get_status(table_name: str) -> str:
        if load_id in warehouse.table(table_name).load_ids():
            return "committed"
        return "failed" if table_name == failed_table else "skipped"

    table_names = [insert.spec.name for insert in INSERTS]
    return [
        StepOutcome(step, name, get_status(name))
        for step, name in enumerate(table_names, start=1)
    ]
