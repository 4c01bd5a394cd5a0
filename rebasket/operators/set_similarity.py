"""Jaccard similarity self-join using MinHash locality-sensitive hashing (LSH).

1. Identical sets are deduplicated, so duplicates are compared once and never missed.
2. MinHash bands hash similar sets into shared buckets. The bands have a fixed shape and are processed in batches,
   so neither the rows shuffled per set nor the false negative rate depends on the number of sets.
3. Oversized buckets, caused by frequent elements, are split using additional hashes if that yields fewer pairs.
4. Small bitmaps prune chance collisions early, and never reject a similar pair.
5. Every candidate is verified on the full sets, so reported values are exact.
"""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    arrow_udf,
    bit_count,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    size,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rebasket.functions.counts import zero_if_null
from rebasket.operators.joins import broadcast_if_small, salted_join
from rebasket.sources.scratch import Scratch, materialize


class Bands(NamedTuple):
    """LSH parameters: two sets are candidates if all ``n_hashes`` MinHashes match in any of ``n_bands`` bands."""

    n_bands: int
    n_hashes: int

    def miss_chance(self, similarity: float) -> float:
        return (1 - similarity**self.n_hashes) ** self.n_bands


# These miss 1.6% of the pairs with a similarity of 0.5, and 0.01% of those with 0.6. Splitting an oversized bucket
# loses 4% and 0.3%, respectively, of the pairs that share no other bucket.
BANDS = Bands(64, 4)
FINER_BANDS = Bands(24, 3)

BANDS_PER_PASS = 32
# Up to this size, comparing the bitmaps of all pairs in a bucket is cheaper than splitting it.
MAX_PAIRED_BUCKET_SIZE = 1024
_SETS_PER_SALT = 256

# Bitmap lengths in 64-bit words. Sets that may saturate the narrow bitmap also get a wide one.
_NARROW_WORDS, _WIDE_WORDS = 4, 16
_WIDE_BITMAP_MIN_SIZE = 80


def _band_buckets(multipliers: np.ndarray, hashed_sets: pa.Array) -> pa.Array:
    """Compute one LSH bucket per band for each non-empty set of hashed elements."""
    elements = hashed_sets.flatten().to_numpy().view(np.uint64)
    sizes = hashed_sets.value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    buckets = np.zeros((len(multipliers), len(sizes)), dtype=np.uint64)
    for band, band_multipliers in zip(buckets, multipliers):
        for multiplier in band_multipliers:
            band += np.minimum.reduceat(elements * multiplier, starts)
    offsets = np.arange(len(sizes) + 1, dtype=np.int32) * len(multipliers)
    return pa.ListArray.from_arrays(offsets, buckets.T.reshape(-1).view(np.int64))


def _lsh_buckets(bands: Bands, seed: tuple[int, ...]) -> Column:
    multipliers = np.random.default_rng(seed).integers(
        2**64, size=bands, dtype=np.uint64
    ) | np.uint64(1)
    buckets_udf = arrow_udf(
        lambda hashed: _band_buckets(multipliers, hashed), "array<bigint>"
    )
    return buckets_udf(transform("elements", lambda element: xxhash64(element))).alias(
        "buckets"
    )


def _parity_bitmaps(n_words: int, sets: pa.Array) -> pa.Array:
    """Build a parity bitmap for each set by toggling one hashed bit per element."""
    hashes = sets.flatten().to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    words, bits = np.divmod(
        (hashes >> np.uint64(40)).astype(np.int64) % (64 * n_words), 64
    )
    words += np.repeat(np.arange(len(sets)) * n_words, sets.value_lengths().to_numpy())
    bitmaps = np.zeros(len(sets) * n_words, np.int64)
    np.bitwise_xor.at(bitmaps, words, 1 << bits)
    return pa.ListArray.from_arrays(
        np.arange(len(sets) + 1, dtype=np.int32) * n_words, bitmaps
    )


def _bitmap_columns() -> list[Column]:
    def build_bitmap(n_words: int) -> Column:
        return arrow_udf(lambda sets: _parity_bitmaps(n_words, sets), "array<bigint>")(
            "elements"
        )

    wide = when(col("size") >= _WIDE_BITMAP_MIN_SIZE, build_bitmap(_WIDE_WORDS))
    return [build_bitmap(_NARROW_WORDS).alias("narrow"), wide.alias("wide")]


def _may_reach_threshold(threshold: float) -> Column:
    """Check whether an upper bound on a pair's Jaccard similarity reaches ``threshold``.

    Each differing bitmap bit implies at least one element in the symmetric difference.
    """

    def can_match(n_differing: Column) -> Column:
        total_size = col("size_a") + col("size_b")
        return (total_size - n_differing) / (total_size + n_differing) >= threshold

    def hamming_distance(left: Column, right: Column) -> Column:
        return bit_count(left.bitwiseXOR(right))

    narrow = sum(
        hamming_distance(get("narrow_a", word), get("narrow_b", word))
        for word in range(_NARROW_WORDS)
    )
    wide = aggregate(
        zip_with("wide_a", "wide_b", hamming_distance), lit(0), lambda acc, x: acc + x
    )
    return (
        can_match(F.abs(col("size_a") - col("size_b")))
        & can_match(narrow)
        & can_match(zero_if_null(wide))
    )


def _split_oversized_buckets(
    oversized: DataFrame, sets: DataFrame, buckets: Column, scratch: Scratch
) -> DataFrame:
    """Split each oversized bucket into sub-buckets, unless its sets are too similar for that to yield fewer pairs."""
    sub_buckets = scratch.store(
        sets.join(oversized, "set_id", "semi").select("set_id", buckets)
    )
    split = (
        oversized.join(sub_buckets, "set_id")
        .withColumn("part", explode("buckets"))
        .drop("buckets")
    )
    sizes = split.groupBy("meeting_point", "n_sets", "part").count()
    pair_ratios = sizes.groupBy("meeting_point").agg(
        F.sum(F.pow(col("count") / col("n_sets"), 2)).alias("share")
    )
    to_split = scratch.store(pair_ratios.filter("share < 1").select("meeting_point"))
    split = split.join(to_split, "meeting_point", "semi").withColumn(
        "meeting_point", xxhash64("meeting_point", "part")
    )
    return split.drop("part").unionByName(
        oversized.join(to_split, "meeting_point", "anti")
    )


def _suffix_columns(df: DataFrame, suffix: str, *names: str) -> DataFrame:
    return df.withColumnsRenamed({name: f"{name}_{suffix}" for name in names})


def _generate_candidate_pairs(
    sets: DataFrame,
    bands: Bands,
    max_bucket_size: int,
    seed: tuple[int, int],
    scratch: Scratch,
) -> DataFrame:
    """Return the ids, sizes and bitmaps of each candidate pair, with one row per shared bucket."""
    set_cols = ["set_id", "size", "narrow", "wide"]
    bucketed = scratch.store(
        sets.select(
            "set_id", "size", *_bitmap_columns(), _lsh_buckets(bands, (*seed, 1))
        )
    )
    bucketed = bucketed.select(*set_cols, explode("buckets").alias("meeting_point"))
    bucket_sizes = bucketed.groupBy("meeting_point").agg(count("*").alias("n_sets"))
    oversized = broadcast_if_small(
        scratch.store(bucket_sizes.filter(col("n_sets") > max_bucket_size))
    )

    # Both sides of the self-join are the same rows, so Spark reuses the shuffle.
    left, right = (
        _suffix_columns(
            bucketed.join(oversized, "meeting_point", "anti"), suffix, *set_cols
        )
        for suffix in "ab"
    )
    candidates = left.hint("merge").join(right, "meeting_point")
    if not oversized.isEmpty():
        split = _split_oversized_buckets(
            bucketed.join(oversized, "meeting_point"),
            sets,
            _lsh_buckets(FINER_BANDS, (*seed, 2)),
            scratch,
        )
        rebucketed = scratch.store(split.drop("n_sets"))
        left, right = (
            _suffix_columns(rebucketed, suffix, *set_cols) for suffix in "ab"
        )
        candidates = candidates.unionByName(
            salted_join(left, right, ["meeting_point"], "set_id_a", _SETS_PER_SALT)
        )
    return candidates.filter(col("set_id_a") < col("set_id_b"))


def _find_similar_distinct_sets(
    sets: DataFrame, threshold: float, bands: Bands, max_bucket_size: int, seed: int
) -> DataFrame:
    batches = []
    for band_offset in range(0, bands.n_bands, BANDS_PER_PASS):
        batch_bands = bands._replace(
            n_bands=min(BANDS_PER_PASS, bands.n_bands - band_offset)
        )
        with Scratch(sets.sparkSession) as scratch:
            candidates = _generate_candidate_pairs(
                sets, batch_bands, max_bucket_size, (seed, band_offset), scratch
            )
            batches.append(
                materialize(
                    candidates.filter(_may_reach_threshold(threshold))
                    .select("set_id_a", "set_id_b")
                    .distinct()
                )
            )
    pairs = reduce(DataFrame.unionByName, batches).distinct()

    for suffix in "ab":
        pairs = pairs.join(
            _suffix_columns(sets, suffix, *sets.columns), f"set_id_{suffix}"
        )
    n_common = size(array_intersect("elements_a", "elements_b"))
    overlaps = pairs.select(
        "set_id_a", "set_id_b", "size_a", "size_b", n_common.alias("n_common")
    )
    jaccard = col("n_common") / (col("size_a") + col("size_b") - col("n_common"))
    return overlaps.withColumn("jaccard", jaccard).filter(col("jaccard") >= threshold)


def find_similar_sets(
    df: DataFrame,
    threshold: float,
    max_bucket_size: int = MAX_PAIRED_BUCKET_SIZE,
    bands: Bands = BANDS,
    seed: int = 7,
) -> DataFrame:
    """Return the pairs ``id_a < id_b`` with ``jaccard >= threshold``, with their set and intersection sizes.

    ``df`` must have a unique ``id`` and ``elements``, a non-empty ascending array of distinct integers. The
    default ``bands`` suit a threshold of 0.5; use ``Bands.miss_chance`` to tune them for other thresholds.
    """
    df = materialize(df)
    sets = materialize(
        df.groupBy("elements").agg(
            F.min("id").alias("set_id"), size("elements").alias("size")
        )
    )
    id_mapping = materialize(df.join(sets, "elements").select("id", "set_id", "size"))

    duplicate_sets = (
        id_mapping.filter(col("id") != col("set_id"))
        .select("set_id", "size")
        .distinct()
    )
    exact_matches = duplicate_sets.select(
        *(
            col(name).alias(f"{name}_{suffix}")
            for name in ("set_id", "size")
            for suffix in "ab"
        ),
        col("size").alias("n_common"),
        lit(1.0).alias("jaccard"),
    )
    set_pairs = _find_similar_distinct_sets(
        sets, threshold, bands, max_bucket_size, seed
    ).unionByName(exact_matches)

    ids_a, ids_b = (
        _suffix_columns(id_mapping.drop("size"), suffix, "id", "set_id")
        for suffix in "ab"
    )
    pairs_with_id_a = materialize(
        salted_join(ids_a, set_pairs, ["set_id_a"], spread_by="id_a")
    )
    in_order = col("id_a") < col("id_b")
    pairs = salted_join(pairs_with_id_a, ids_b, ["set_id_b"], spread_by="id_a")
    return pairs.filter(in_order | (col("set_id_a") != col("set_id_b"))).select(
        least("id_a", "id_b").alias("id_a"),
        greatest("id_a", "id_b").alias("id_b"),
        when(in_order, col("size_a"))
        .otherwise(col("size_b"))
        .cast("bigint")
        .alias("size_a"),
        when(in_order, col("size_b"))
        .otherwise(col("size_a"))
        .cast("bigint")
        .alias("size_b"),
        col("n_common").cast("bigint"),
        "jaccard",
    )
