"""A table with a declared schema, written in atomic loads."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.operators.constraints import (
    ERROR_FIELDS,
    conform_to_schema,
    reporting_violations,
)
from tunemart.operators.shorthand import NO_DICTIONARY_ENCODING, DictionaryEncoding
from tunemart.schema import Field, TableSpec, to_ddl
from tunemart.storage.layout import REJECTED, SECTION, section_expr, write_load
from tunemart.storage.manifest import (
    Load,
    Manifest,
    read_latest_manifest,
    list_older_manifests,
    publish_manifest,
)
from tunemart.storage.paths import SharedPath
from tunemart.storage.revisions import get_current_rows

BucketCount = Callable[[TableSpec, DataFrame], int]
CommitCheck = Callable[[TableSpec, DataFrame], None]


class TableNotFound(LookupError):
    """The table was never created, or has been dropped."""


class StoredTable:
    """A table stored in a folder and partitioned by section.

    Supports one writer at a time; readers only see fully committed loads. Files are never modified
    or deleted, so a DataFrame remains a valid snapshot regardless of later changes to the table.

    `bucket_count` is called once, with the rows of a bucketed table's first load. `before_commit`
    is called with the rows of each load after they are written, and can abort the commit by
    raising.
    """

    def __init__(
        self,
        folder: SharedPath,
        bucket_count: BucketCount,
        before_commit: CommitCheck | None = None,
    ):
        self.folder = folder
        self._bucket_count = bucket_count
        self._before_commit = before_commit
        self._known: Manifest | None = None

    def exists(self) -> bool:
        return self._latest().spec is not None

    @property
    def manifest(self) -> Manifest:
        manifest = self._latest()
        if manifest.spec is None:
            raise TableNotFound(f"there is no table at {self.folder}")
        return manifest

    @property
    def spec(self) -> TableSpec:
        """The spec that the table was created with."""
        return self.manifest.spec

    def create(self, spec: TableSpec) -> None:
        """Create an empty table if it does not exist."""
        manifest = self._latest()
        if manifest.spec is None:
            version = manifest.version + 1
            self._publish(Manifest(version, spec, created=version))

    def drop(self) -> None:
        """Drop the table if it exists. Its files stay until they are cleaned up."""
        manifest = self._latest()
        if manifest.spec is not None:
            self._publish(Manifest(manifest.version + 1))

    def load_ids(self) -> list[str]:
        """Return the ids of the committed loads, oldest first."""
        return [load.load_id for load in self.manifest.loads]

    def source_ids(self) -> set[str]:
        """Return the ids of the upstream loads that this table was populated from."""
        return {source for load in self.manifest.loads for source in load.sources}

    def read(
        self,
        *,
        sections: Collection[str] | None = None,
        loads: Collection[str] | None = None,
        bookkeeping: bool = False,
    ) -> DataFrame:
        """Read the current rows, optionally limited to the given partitions or loads.

        Set `bookkeeping` to include the metadata columns.
        """
        spec = self.spec
        df = get_current_rows(
            self.read_all_revisions(sections=sections, loads=loads), spec
        )
        hidden_fields = [] if bookkeeping else spec.stored_fields[len(spec.fields) :]
        return df.drop(*(field.name for field in hidden_fields))

    def read_all_revisions(
        self,
        *,
        sections: Collection[str] | None = None,
        loads: Collection[str] | None = None,
    ) -> DataFrame:
        """Read all row revisions with their metadata columns, scanning only matching folders."""
        manifest = self.manifest
        folders = [
            self._section_folder(load, section)
            for load in manifest.loads
            if loads is None or load.load_id in loads
            for section in load.sections
            if sections is None or section in sections
        ]
        return self._scan(folders, manifest.spec.stored_fields)

    def read_with_positions(self) -> DataFrame:
        """Read the table with each row's `file` path and `position` (row index) in that file."""
        if not self.sections():
            return self.read().selectExpr("*", "'' AS file", "0L AS position")
        position_exprs = (
            "_metadata.file_path AS file",
            "_metadata.row_index AS position",
        )
        return self.read().selectExpr("*", *position_exprs)

    def rejects(self, load_id: str | None = None) -> DataFrame:
        """Read the rows quarantined by committed loads, each with its first validation error."""
        manifest = self.manifest
        folders = [
            self._section_folder(load, REJECTED)
            for load in manifest.loads
            if load.has_rejects and load_id in (None, load.load_id)
        ]
        return self._scan(folders, manifest.spec.stored_fields + ERROR_FIELDS)

    def sections(self, load_id: str | None = None) -> set[str]:
        """Return the non-empty partitions of the table, or of a single load."""
        loads = [
            load for load in self.manifest.loads if load_id in (None, load.load_id)
        ]
        return {section for load in loads for section in load.sections}

    def sections_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that the rows of `df` belong to."""
        return {
            name for (name,) in df.select(section_expr(self.spec)).distinct().collect()
        }

    def _section_folder(self, load: Load, section: str) -> str:
        return f"{self.folder}/{load.folder}/{SECTION}={section}"

    def unused_paths(self) -> list[str]:
        """List paths of dropped, replaced and failed loads, replaced partitions and old manifests.

        A load's folder name contains the only version that can commit it. Until that version
        exists, the load may still be running, so it is not listed.
        """
        manifest, unused = self._latest(), []
        loads = {load.folder: load for load in manifest.loads}
        for name in self.folder.child_names():
            if name in loads:
                active = [
                    f"{SECTION}={section}"
                    for section in (*loads[name].sections, REJECTED)
                ]
                written = (
                    x
                    for x in (self.folder / name).child_names()
                    if x.startswith(SECTION)
                )
                unused += [
                    f"{self.folder}/{name}/{x}" for x in written if x not in active
                ]
            elif (match := re.match(r"load=(\d+)-", name)) and int(
                match[1]
            ) <= manifest.version:
                unused.append(f"{self.folder}/{name}")
        return unused + list_older_manifests(self.folder, manifest.version)

    def append(
        self,
        df: DataFrame,
        load_id: str | None = None,
        *,
        strict: bool = False,
        by_position: bool = False,
        replacing: Collection[str] = (),
        of_level: int | None = None,
        run_id: str | None = None,
        sources: Collection[str] = (),
        shorthand: DictionaryEncoding = NO_DICTIONARY_ENCODING,
    ) -> bool:
        """Validate and append rows atomically. Return False if `load_id` is already committed.

        Args:
            df: Rows to append. Columns are matched by name, or by position if `by_position`.
                Missing columns are null, except for the identity column, which is generated.
            load_id: Idempotency key that makes a retry a no-op. By default each call is a new load.
            strict: Raise `ConstraintViolation` and commit nothing if any row is invalid, instead
                of quarantining such rows.
            replacing: Partitions whose existing rows are removed in the same commit.
            of_level: Replace partitions only in loads of this compaction level; the new load is
                one level higher.
            run_id: Id of the run that wrote the load, recorded in the manifest.
            sources: Ids of the upstream loads that `df` comes from, recorded in the manifest.
            shorthand: Dictionary encoding for frequent strings in `df`, which are shuffled as
                codes and stored decoded.
        """
        manifest = self.manifest
        if any(load.load_id == load_id for load in manifest.loads):
            return False
        spec = manifest.spec
        version = manifest.version + 1
        buckets = manifest.buckets
        if spec.distribute_by and not buckets:
            buckets = self._bucket_count(spec, df)
        folder = f"load={version}-{uuid.uuid4().hex}"
        first_identity = self._next_identity(manifest)
        conformed_df = conform_to_schema(df, spec, by_position)
        with reporting_violations(spec.name):
            written_sections = write_load(
                conformed_df,
                spec,
                self.folder / folder,
                buckets,
                first_identity,
                strict,
                shorthand,
            )
        load = Load(
            load_id=load_id or folder,
            folder=folder,
            sections=[section for section in written_sections if section != REJECTED],
            has_rejects=REJECTED in written_sections,
            first_identity=first_identity,
            run_id=run_id,
            sources=list(sources),
            level=0 if of_level is None else of_level + 1,
        )
        if self._before_commit:
            self._before_commit(spec, self._load_rows(load, spec))
        loads = (*_prune_loads(manifest.loads, load, replacing, of_level), load)
        self._publish(replace(manifest, version=version, buckets=buckets, loads=loads))
        return True

    def _next_identity(self, manifest: Manifest) -> int:
        """Return the next identity value above all stored ones, reading only the latest load."""
        spec = manifest.spec
        if not (spec.identity and manifest.loads):
            return 0
        latest_load = manifest.loads[-1]
        max_identity = (
            self._load_rows(latest_load, spec).agg(F.max(spec.identity)).first()[0]
        )
        return max(
            latest_load.first_identity, 0 if max_identity is None else max_identity + 1
        )

    def _load_rows(self, load: Load, spec: TableSpec) -> DataFrame:
        return self._scan(
            [self._section_folder(load, name) for name in load.sections], spec.fields
        )

    def _scan(self, folders: list[str], fields: tuple[Field, ...]) -> DataFrame:
        spark = self.folder.spark
        if folders:
            return spark.read.schema(to_ddl(fields)).parquet(*folders)
        null_exprs = [
            f"CAST(NULL AS {field.data_type}) AS `{field.name}`" for field in fields
        ]
        return spark.range(0).selectExpr(*null_exprs).limit(0)

    def _latest(self) -> Manifest:
        self._known = read_latest_manifest(self.folder, self._known)
        return self._known

    def _publish(self, manifest: Manifest) -> None:
        publish_manifest(self.folder, manifest)
        self._known = manifest


def _prune_loads(
    existing_loads: Iterable[Load],
    new_load: Load,
    replacing: Collection[str],
    of_level: int | None,
) -> Iterator[Load]:
    """Yield the existing loads with their replaced partitions removed.

    An empty load is retained only to detect retries. A load without an explicit id cannot be
    retried, nor can a micro-batch once a later batch of the same stream is committed.
    """
    for old in existing_loads:
        load = old
        if of_level in (None, old.level):
            load = replace(
                old, sections=[name for name in old.sections if name not in replacing]
            )
        was_unnamed = load.load_id == load.folder and not old.is_empty
        if not (
            load.is_empty and (was_unnamed or load.stream == new_load.stream != "")
        ):
            yield load
