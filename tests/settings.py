"""Spark session settings that make small test inputs exercise the code paths for large data."""

from contextlib import contextmanager

from rebasket.operators.running import GROUP_LIMIT_SETTING

# Lower the per-task group limit to 12 rows so that small inputs trigger hot-key handling.
SMALL_TASKS = {
    GROUP_LIMIT_SETTING: "12",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def session_settings(spark, settings):
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)
