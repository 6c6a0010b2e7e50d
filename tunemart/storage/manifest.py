"""Versioned manifests that list a table's committed loads.

Spark writes each load to its own directory. The load is committed when the next manifest version
references it, so its rows, quarantined rows and load id become visible atomically.
"""

from __future__ import annotations

import json
import re
from dataclasses import asdict, dataclass, field

from tunemart.schema import TableSpec
from tunemart.storage.paths import SharedPath


class ConcurrentWriteError(RuntimeError):
    """Another writer changed the table first. Nothing was committed; the write can be retried."""


def batch_id(stream: str, batch_number: int) -> str:
    """Return the load id for a micro-batch. Tables only need to retain the latest id per stream."""
    return f"batch {batch_number} of stream {stream}"


@dataclass(frozen=True)
class Load:
    """Metadata for one committed write.

    Attributes:
        load_id: Caller-supplied idempotency key, used to detect retries.
        folder: Data directory, relative to the table directory.
        sections: Sections written by this load that no later load has replaced.
        has_rejects: Whether any rows were quarantined.
        first_identity: Lowest identity key available to this load.
        run_id: Id of the run that committed the load, if provided.
        sources: Loads of the upstream table that the rows were selected from.
        level: Compaction level, or how many times the rows have been merged from smaller loads.
    """

    load_id: str
    folder: str
    sections: list[str]
    has_rejects: bool
    first_identity: int
    run_id: str | None
    sources: list[str] = field(default_factory=list)
    level: int = 0

    @property
    def stream(self) -> str:
        """The stream name if the load id came from `batch_id`, otherwise an empty string."""
        match = re.fullmatch(r"batch \d+ of stream (.+)", self.load_id)
        return match[1] if match else ""

    @property
    def is_empty(self) -> bool:
        return not (self.sections or self.has_rejects or self.sources)


@dataclass(frozen=True)
class Manifest:
    """A snapshot of a table's metadata at one version.

    `spec` is None before the table is created and after it is dropped. `created` is the version
    that created the table, which distinguishes it from earlier tables with the same name.
    `buckets` is set by the first load of a bucketed table.
    """

    version: int = 0
    spec: TableSpec | None = None
    buckets: int | None = None
    created: int | None = None
    loads: tuple[Load, ...] = ()


def _manifest_file(table_folder: SharedPath, version: int) -> SharedPath:
    return table_folder / "_manifests" / f"{version:010d}.json"


def read_latest_manifest(
    table_folder: SharedPath, cached: Manifest | None = None
) -> Manifest:
    """Return the latest manifest, reusing `cached` if no newer version exists."""
    if cached and not _manifest_file(table_folder, cached.version + 1).exists():
        # The next version may also be missing because old manifests were cleaned up.
        if _manifest_file(table_folder, cached.version).exists():
            return cached
    names = (table_folder / "_manifests").child_names()
    versions = [
        int(name.removesuffix(".json")) for name in names if name.endswith(".json")
    ]
    if not versions:
        return Manifest()
    data = json.loads(_manifest_file(table_folder, max(versions)).read_text())
    return Manifest(
        version=data["version"],
        spec=data["spec"] and TableSpec.from_dict(data["spec"]),
        buckets=data["buckets"],
        created=data["created"],
        loads=tuple(Load(**load) for load in data["loads"]),
    )


def list_older_manifests(table_folder: SharedPath, version: int) -> list[str]:
    """Return the paths of the manifests before `version`, oldest first."""
    folder = table_folder / "_manifests"
    current_path = str(_manifest_file(table_folder, version))
    paths = (
        str(folder / name) for name in folder.child_names() if name.endswith(".json")
    )
    return [path for path in paths if path < current_path]


def publish_manifest(table_folder: SharedPath, manifest: Manifest) -> None:
    try:
        _manifest_file(table_folder, manifest.version).publish_text(
            json.dumps(asdict(manifest))
        )
    except FileExistsError as error:
        raise ConcurrentWriteError(
            f"{table_folder} changed during the write"
        ) from error
