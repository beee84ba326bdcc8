"""Session settings the library is designed for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes: ANSI casts (overflow raises instead of wrapping),
# adaptive execution with skew-join splitting and runtime broadcast decisions,
# and a fixed UTC session zone for the few zone-aware conversions at the edges.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "starling",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
