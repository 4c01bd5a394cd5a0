"""Column expression helpers for per-row computation with higher-order functions."""

import json
import zlib
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, crc32, from_json, lit


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, no matter how often ``body`` references it."""
    return aggregate(array(), value, lambda acc, _: acc, body)


def json_literal(value: list, schema: str) -> Column:
    """Build a large literal by sending it to the JVM as a single JSON string, which the optimiser parses once."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), schema)


def literal_lookup(mapping: Mapping[str, int]) -> Callable[[Column], Column]:
    """Build a function that looks up a string in a literal map and returns null for missing keys.

    Map lookups in Spark are linear scans, so the literal is an array of small maps bucketed by the key's CRC32.
    """
    buckets = [{} for _ in range(len(mapping) // 3 + 1)]
    for key, value in mapping.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    maps = json_literal(buckets, "array<map<string, int>>")
    return lambda key: maps[(crc32(key) % len(buckets)).cast("int")][key]
