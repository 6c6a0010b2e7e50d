"""JSONPath lists that map values in a JSON object to table columns."""

from __future__ import annotations

import json
import re

from pyspark.sql import SparkSession

from tunemart.schema import TableSpec
from tunemart.storage.paths import SharedPath

# Object keys and array indices, ordered from root to leaf.
JsonPath = tuple[str | int, ...]

_PATH_STEP_PATTERN = r"""\.([^.\[\]]+)|\['(.*?)'\]|\["(.*?)"\]|\[(\d+)\]"""


def path_steps(path: str) -> JsonPath:
    """Parse a JSONPath in dot or bracket notation, such as `$.trial['arms'][1]`, into steps."""
    if not re.fullmatch(rf"\$(?!\[\d)(?:{_PATH_STEP_PATTERN})+", path):
        raise ValueError(f"{path!r} is not a path into a JSON object")
    return tuple(
        int(index) if index else dotted or single_quoted or double_quoted
        for dotted, single_quoted, double_quoted, index in re.findall(
            _PATH_STEP_PATTERN, path
        )
    )


def paths_by_name(spec: TableSpec) -> list[str]:
    """Return paths that map each column to the top-level key with exactly the same name."""
    return [f"$['{name}']" for name in spec.columns]


def read_path_list(spark: SparkSession, location: str, spec: TableSpec) -> list[str]:
    """Read the JSONPath list for a table.

    `location` is a JSON file of the form {"jsonpaths": [...]} or, if it ends in .parquet, a table
    with the columns column_no and json_path.
    """
    if not location.rstrip("/").endswith(".parquet"):
        return json.loads(SharedPath(spark, location).read_text())["jsonpaths"]
    paths_df = spark.read.schema("column_no bigint, json_path string").parquet(location)
    # One extra row is enough for the load to reject a list that is too long.
    rows = paths_df.orderBy("column_no").take(len(spec.fields) + 1)
    if [row.column_no for row in rows] != list(range(1, len(rows) + 1)):
        raise ValueError(
            f"the entries of {location} must be numbered 1, 2, 3 and so on"
        )
    return [row.json_path for row in rows]
