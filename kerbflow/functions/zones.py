"""Time zone validation and conversion. Spark raises on unknown zones, so names are validated before use."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, convert_timezone, expr, lit, when

# IANA aliases missing from Java's available zone IDs, mapped to their canonical zones.
EXTRA_ZONE_ALIASES = {
    "EST": "America/Panama",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


def is_zone_name(spark: SparkSession, column: str) -> Column:
    """Check whether the column holds an IANA zone name. Offsets and Java-specific abbreviations are rejected."""
    java = spark.sparkContext._gateway.jvm.java
    java_zone_ids = java.lang.String.join(
        ",", java.time.ZoneId.getAvailableZoneIds()
    ).split(",")
    names = sorted(
        name
        for name in (*java_zone_ids, *EXTRA_ZONE_ALIASES)
        if not name.startswith("SystemV/")
    )
    return expr(f"`{column}` IN ({', '.join(map(repr, names))})")


def to_utc(local_time: Column, zone: Column) -> Column:
    """Convert a local time to UTC. Times in a DST gap or overlap use the offset from before the transition."""
    alias_cases = (
        when(zone == alias, canonical)
        for alias, canonical in EXTRA_ZONE_ALIASES.items()
    )
    return convert_timezone(coalesce(*alias_cases, zone), lit("UTC"), local_time)
