"""Cluster bucketed candidates into exact groups of similar items, without enumerating all pairs in a group.

A bucket may hold millions of near-duplicates. Its members are first compared with only two leaders, which connects
most of them. After that, only a link between different groups can change the result, so the members outside a
bucket's largest group are compared with the other members in fixed-size tiles. The resulting groups are the same
as those from an all-pairs comparison within every bucket.
"""

from collections.abc import Callable
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from rebasket.llm.components import find_connected_components, with_component
from rebasket.llm.tables import build_bitmap_filter, compute_group_count
from rebasket.sources.scratch import Scratch

PairPredicate = Callable[[Column, Column], Column]
Transform = Callable[[DataFrame], DataFrame]

_POSTINGS_PER_TASK = 100_000


class LinkResult(NamedTuple):
    links: DataFrame
    groups: DataFrame


def _distinct_pairs(joined: DataFrame, left_col: str, right_col: str) -> DataFrame:
    return joined.select(
        least(left_col, right_col).alias("a"), greatest(left_col, right_col).alias("b")
    ).distinct()


def _leader_pairs(
    members: DataFrame, prefilter: PairPredicate, seed: int, store: Transform
) -> DataFrame:
    """Pair members with their bucket's most typical member and, in case it is an outlier, one from a random group."""
    group_hash = xxhash64("group", lit(seed))
    member = struct("node", "group", "traits")
    selected = array(
        min_by(member, struct("rank", group_hash)), max_by(member, group_hash)
    )
    leaders = store(
        members.groupBy("bucket").agg(explode(array_distinct(selected)).alias("leader"))
    )
    is_candidate = (col("group") != col("leader.group")) & prefilter(
        col("traits"), col("leader.traits")
    )
    return _distinct_pairs(
        members.join(leaders, "bucket").filter(is_candidate), "node", "leader.node"
    )


def _filter_unresolved_buckets(members: DataFrame, store: Transform) -> DataFrame:
    """Keep the members of buckets with multiple groups. ``stray`` flags those outside their bucket's largest group."""
    group_sizes = members.groupBy("bucket", "group").count()
    bucket_stats = group_sizes.groupBy("bucket").agg(
        F.sum("count").alias("n_members"),
        (F.sum("count") - F.max("count")).alias("n_strays"),
        F.count("*").alias("n_groups"),
        max_by("group", "count").alias("largest"),
    )
    joined = members.join(store(bucket_stats.filter("n_strays > 0")), "bucket")
    return joined.withColumn("stray", col("group") != col("largest"))


def _minority_group_pairs(
    members: DataFrame, prefilter: PairPredicate, tile_size: int
) -> DataFrame:
    def assign_tile(size_col: str) -> Column:
        return pmod(xxhash64("node"), ceil(col(size_col) / tile_size))

    def explode_tiles(size_col: str) -> Column:
        return explode(sequence(lit(0), ceil(col(size_col) / tile_size) - 1))

    member = struct("node", "group", "stray", "traits")
    minority_members = members.filter("stray").select(
        "bucket",
        assign_tile("n_strays").alias("across"),
        explode_tiles("n_members").alias("down"),
        member.alias("one"),
    )
    all_members = members.select(
        "bucket",
        explode_tiles("n_strays").alias("across"),
        assign_tile("n_members").alias("down"),
        member.alias("other"),
    )
    is_cross_group = ~col("other.stray") | (col("one.group") < col("other.group"))
    tiled_pairs = minority_members.join(all_members, ["bucket", "across", "down"])
    is_candidate = is_cross_group & prefilter(col("one.traits"), col("other.traits"))
    return _distinct_pairs(tiled_pairs.filter(is_candidate), "one.node", "other.node")


def filter_shared_buckets(postings: DataFrame, scratch: Scratch) -> DataFrame:
    """Keep the postings of multi-node buckets, deduplicating buckets with identical nodes by lowest ``rank``."""
    signature = (
        F.count("*").alias("n"),
        F.min("node").alias("first"),
        bit_xor(xxhash64("node")).alias("checksum"),
    )
    buckets = (
        postings.groupBy("bucket")
        .agg(*signature, F.min("rank").alias("rank"))
        .filter("n > 1")
    )
    unique_buckets = buckets.groupBy("n", "first", "checksum").agg(
        min_by("bucket", "rank").alias("bucket")
    )
    unique_buckets = scratch.store(unique_buckets.select("bucket"))
    return postings.filter(build_bitmap_filter(unique_buckets, "bucket")).join(
        unique_buckets, "bucket", "left_semi"
    )


def link_buckets(
    postings: DataFrame,
    prefilter: PairPredicate,
    verify: Transform,
    scratch: Scratch,
    tile_size: int = 256,
) -> LinkResult:
    """Link the nodes that share a bucket and pass both ``prefilter`` and ``verify``.

    ``postings`` is a materialized table of ``bucket``, ``node``, a ``rank`` that is lowest for the most typical
    member, and compact ``traits``. ``prefilter`` is a cheap predicate on two nodes' traits. ``verify`` takes pairs
    (``a``, ``b``) and returns the confirmed links. The result holds enough links to connect each group, and the
    groups as returned by ``find_connected_components``.

    Leaders are resampled from the members outside each bucket's largest group while it is cost-effective: the next
    round must be able to resolve, and the last must have resolved, more than ``tile_size`` group pairs per posting.
    """
    n_postings = postings.count()
    pair_budget = tile_size * n_postings
    n_tasks = compute_group_count(n_postings, _POSTINGS_PER_TASK, postings.sparkSession)

    def store(df: DataFrame) -> DataFrame:
        """Coalesce and store. These tables scale with the postings, far fewer rows than shuffles are sized for."""
        return scratch.store(df.coalesce(n_tasks))

    members = minority_members = postings.withColumn("group", col("node"))
    links, prev_remaining_pairs = None, float("inf")
    for seed in count():
        new_links = store(
            verify(_leader_pairs(minority_members, prefilter, seed, store))
        )
        links = new_links if links is None else links.unionByName(new_links)
        groups = find_connected_components(links, scratch)
        members = store(
            _filter_unresolved_buckets(
                with_component(members.select(*postings.columns), groups), store
            )
        )
        minority_members = members.filter("stray")
        remaining_pairs = (
            minority_members.agg(F.sum(col("n_groups") ** 2 / col("n_strays"))).first()[
                0
            ]
            or 0
        )
        if min(remaining_pairs, prev_remaining_pairs - remaining_pairs) <= pair_budget:
            break
        prev_remaining_pairs = remaining_pairs
    if remaining_pairs:
        new_links = scratch.store(
            verify(_minority_group_pairs(members, prefilter, tile_size))
        )
        if not new_links.isEmpty():
            links = links.unionByName(new_links)
            groups = find_connected_components(links, scratch)
    return LinkResult(links, groups)


def every_link(
    postings: DataFrame,
    prefilter: PairPredicate,
    verify: Transform,
    scratch: Scratch,
    tile_size: int = 256,
) -> LinkResult:
    """Like ``link_buckets``, but return all links. Their number is quadratic in the size of a near-duplicate group."""
    members = scratch.store(
        _filter_unresolved_buckets(
            postings.withColumn("group", col("node")), scratch.store
        )
    )
    links = scratch.store(verify(_minority_group_pairs(members, prefilter, tile_size)))
    return LinkResult(links, find_connected_components(links, scratch))


def with_endpoint_values(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join ``column`` of ``nodes`` onto the endpoints ``a`` and ``b``, as ``<column>_a`` and ``<column>_b``."""
    pairs = pairs.select("a", "b")
    for endpoint in "ba":
        pairs = pairs.join(
            nodes.select("node", column).toDF(endpoint, f"{column}_{endpoint}"),
            endpoint,
        )
    return pairs
