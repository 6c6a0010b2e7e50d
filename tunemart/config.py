"""Configuration for warehouse jobs."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass


@dataclass(frozen=True)
class Config:
    """Warehouse location, input locations and load options.

    Locations are paths or URIs on any file system accessible to the cluster. Set credentials in
    the cluster's Hadoop configuration, not here.

    Attributes:
        warehouse: Root directory of the warehouse tables.
        log_data: Path prefix of the raw event logs, or a Parquet archive of their lines.
        log_paths: Location of the path list that maps log keys to staging columns.
        song_data: Path prefix of the raw catalogue files, or a Parquet archive of their contents.
        log_framing, song_framing: How JSON objects are delimited: one per "line", one per
            "file", or "concatenated" with optional whitespace between them.
        strict: Abort the load on an invalid row instead of quarantining it.
        buckets: Number of buckets for new distributed tables. By default, this is derived from
            the size of the initial load.
    """

    warehouse: str
    log_data: str | None = None
    log_paths: str | None = None
    song_data: str | None = None
    log_framing: str = "line"
    song_framing: str = "file"
    strict: bool = False
    buckets: int | None = None

    @classmethod
    def from_toml(cls, path: str) -> Config:
        with open(path, "rb") as file:
            return cls(**tomllib.load(file))

    def require(self, setting: str) -> str:
        """Return a required input location, raising ValueError if it is not set."""
        location = getattr(self, setting)
        if not location:
            raise ValueError(f"the configuration does not set {setting}")
        return location
