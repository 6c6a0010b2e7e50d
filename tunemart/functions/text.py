"""Text normalisation for name matching, and user agent parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def normalise_nfc(value: Column) -> Column:
    """Normalise to Unicode NFC using Spark's bundled ICU library, skipping ASCII strings."""
    composed = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), value, F.lit(False)
    )
    return F.when(F.octet_length(value) > F.length(value), composed).otherwise(value)


def normalise_text(value: Column) -> Column:
    """Apply NFC normalisation, convert to lowercase, and collapse and trim whitespace."""
    return F.trim(F.regexp_replace(F.lower(normalise_nfc(value)), r"[ \t\r\n]+", " "))


def parse_user_agent_app(user_agent: Column) -> Column:
    """Extract the app from a user agent like 'app/1.2 (device; system)'."""
    return _extract_user_agent_part(user_agent, r"^([^/]*)/")


def parse_user_agent_device(user_agent: Column) -> Column:
    """Extract the device from a user agent like 'app/1.2 (device; system)'."""
    return _extract_user_agent_part(user_agent, r"^[^(]*\(([^;)]*)[;)]")


def _extract_user_agent_part(user_agent: Column, pattern: str) -> Column:
    part = F.regexp_extract(F.replace(user_agent, F.lit('"')), pattern, 1)
    return F.coalesce(F.nullif(part, F.lit("")), F.lit(UNKNOWN))
