"""Table spec and JSONPaths for the product trial exposures nested in the event logs."""

from __future__ import annotations

from tunemart.schema import EVENT_STAGING, TIMESTAMP, Field, TableSpec, text

TRIAL_EXPOSURES = TableSpec(
    "trial_exposures",
    (
        Field("session_id", "bigint"),
        Field("ts", TIMESTAMP),
        text("page"),
        text("trial_name"),
        text("trial_page"),
        Field("second_arm", "int"),
    ),
    bookkeeping=EVENT_STAGING.bookkeeping,
)

TRIAL_PATHS = (
    "$.sessionId",
    "$.ts",
    "$.page",
    "$.trial.name",
    "$['trial']['page']",
    "$.trial.arms[1]",
)
