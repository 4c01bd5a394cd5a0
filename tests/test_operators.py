"""Test the generic operators against brute-force results on skewed inputs."""

import itertools
import random
import re
import statistics
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    least,
    lit,
    sequence,
    spark_partition_id,
)

from rebasket.operators import cooccurrence, set_similarity
from rebasket.operators.correlation import pairwise_correlations
from rebasket.operators.itemsets import frequent_itemsets
from rebasket.operators.joins import (
    DuplicateKeyError,
    join_lookup,
    require_unique,
    salt_counts,
    salted_join,
)
from rebasket.operators.nearest import nearest_in_group
from rebasket.operators.running import (
    SLICE,
    with_window_columns,
    number_rows,
    slice_large_groups,
)
from rebasket.operators.set_similarity import Bands, find_similar_sets
from rebasket.sources.scratch import materialize, create_small_table
from tests.comparing import assert_same_rows


@pytest.fixture
def skewed(spark):
    rng = random.Random(1)
    rows = [
        (0 if serial % 2 else rng.randrange(1, 90), serial, rng.choice([None, 1, 5]))
        for serial in range(900)
    ]
    return create_small_table(spark, rows, "key int, serial int, amount int")


def largest_share(df, column) -> float:
    counts = [row["count"] for row in df.groupBy(column).count().collect()]
    return max(counts) / sum(counts)


def test_skewed_group_is_sliced_and_matches_single_window(skewed, small_tasks):
    sliced = slice_large_groups(skewed, ["key"], ["serial"])
    assert largest_share(sliced.where("key = 0"), SLICE) < 0.3

    window_columns = dict(
        sums_before={"sum": "amount"},
        previous={"lag": "serial"},
        following={"lead": "serial"},
    )
    actual = with_window_columns(sliced, ["key"], ["serial"], **window_columns)
    window = Window.partitionBy("key").orderBy("serial")
    expected = skewed.select(
        "*",
        coalesce(
            F.sum("amount").over(window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        ).alias("sum"),
        lag("serial").over(window).alias("lag"),
        lead("serial").over(window).alias("lead"),
    )
    assert_same_rows(actual.select(*expected.columns), expected)


def test_small_groups_are_not_sliced(skewed):
    assert SLICE not in slice_large_groups(skewed, ["key"], ["serial"]).columns


def test_rows_are_numbered_across_slices(skewed, small_tasks):
    assert (
        number_rows(skewed, ["serial"], "number").where("number = serial").count()
        == 900
    )


def test_salted_join_matches_plain_join_and_splits_hot_key(skewed, small_tasks):
    right = skewed.select("key", col("serial").alias("other"))
    joined = salted_join(skewed, right, ["key"], spread_by="serial", rows_per_salt=8)
    assert_same_rows(joined, skewed.join(right, "key"))
    assert largest_share(joined.withColumn("task", spark_partition_id()), "task") < 0.34


def test_salting_has_no_limit_on_hot_keys_or_salts_per_key(spark):
    left = spark.range(20_000).select(
        "id", least(col("id") / 8, lit(1500)).cast("int").alias("key")
    )
    assert Counter(salts for _, salts in salt_counts(left, ["key"], 4).collect()) == {
        2: 1500,
        2000: 1,
    }
    joined = salted_join(left, left.select("key").distinct(), ["key"], spread_by="id")
    assert_same_rows(joined.select(*left.columns), left)


def test_join_lookup_overwrites_existing_columns_and_keeps_unmatched_rows(spark):
    df = create_small_table(
        spark, [(1, "old"), (2, "old"), (None, "old")], "key int, name string"
    )
    lookup = create_small_table(spark, [(1, "new")], "key int, name string")
    assert dict(join_lookup(df, lookup, ["key"]).collect()) == {
        1: "new",
        2: None,
        None: None,
    }


def test_require_unique_reports_duplicate_key(skewed):
    require_unique(skewed, ["serial"], "rows")
    with pytest.raises(DuplicateKeyError, match="rows holds the key {'key': 0}"):
        require_unique(skewed.where("key = 0"), ["key"], "rows")


def test_correlations_exclude_nulls_pairwise(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"a": rng.normal(size=300), "constant": 0.1})
    pdf["huge"] = 1e9 + pdf.a + rng.normal(size=300)
    pdf["sparse"] = pdf.a.where(pdf.a > 0) ** 2
    pdf["flat_on_sparse"] = np.where(pdf.a > 0, 0.3, pdf.a)
    df = spark.createDataFrame(pa.Table.from_pandas(pdf))

    actual = pairwise_correlations(df.repartition(3), pdf.columns).collect()
    assert len(actual) == 10
    for a, b, n_rows, correlation in actual:
        non_null = pdf[[a, b]].dropna()
        assert n_rows == len(non_null)
        assert correlation == (
            pytest.approx(non_null[a].corr(non_null[b]))
            if non_null.nunique().min() > 1
            else None
        )


@pytest.fixture
def baskets(spark):
    """Build skewed baskets: most contain item 0, many are duplicates, and one contains every item."""
    rng = random.Random(4)
    sets = [
        sorted({0, *rng.choices(range(40), range(40, 0, -1), k=rng.randrange(7))})
        for _ in range(300)
    ]
    sets += [[1, 2, 3, 5, 8, 13]] * 40 + [list(range(40))]
    counts = create_small_table(
        spark, Counter(itertools.chain(*sets)).items(), "item int, n bigint"
    )
    return (
        sets,
        create_small_table(spark, enumerate(sets), "set_id int, items array<int>"),
        counts,
    )


@pytest.mark.parametrize("block_items", [128, 3])
def test_pair_counts(baskets, block_items, capsys):
    sets, sets_df, _ = baskets
    expected = Counter(
        pair for items in sets for pair in itertools.combinations(items, 2)
    )
    actual = cooccurrence.count_pairs(sets_df, 3, block_items).select(
        "partner", "item", "n"
    )
    assert sorted(actual.collect()) == sorted(
        (*pair, n) for pair, n in expected.items() if n >= 3
    )
    actual.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_pair_generation_for_large_set_is_split_across_tasks(spark):
    sets_df = create_small_table(
        spark, [(1, list(range(3000))), (2, [0, 2999])], "set_id int, items array<int>"
    )
    assert (
        largest_share(
            cooccurrence.split_sets_into_blocks(sets_df).withColumn(
                "task", spark_partition_id()
            ),
            "task",
        )
        < 0.34
    )
    assert cooccurrence.count_pairs(sets_df, 1).agg(count("*"), F.sum("n")).first() == (
        4_498_500,
        4_498_501,
    )


def test_frequent_itemsets_have_no_size_limit(baskets):
    sets, sets_df, item_counts = baskets
    subsets = (
        itertools.combinations(items, size)
        for items in sets[:-1]
        for size in range(1, len(items) + 1)
    )
    expected = [
        (list(subset), n + 1)
        for subset, n in Counter(itertools.chain(*subsets)).items()
        if n + 1 >= 6
    ]
    actual = frequent_itemsets(sets_df, item_counts, 6).collect()
    assert sorted((sorted(row["items"]), row.n) for row in actual) == sorted(expected)


@pytest.mark.parametrize("largest_bucket", [64, 2])
def test_similar_sets(spark, largest_bucket):
    rng = random.Random(5)
    base_sets = [
        {*range(5), *rng.sample(range(5, 3000), rng.randrange(8, 40))}
        for _ in range(60)
    ]
    sets = [
        {x for x in base_set if rng.random() < 0.85} | {rng.randrange(3000)}
        for base_set in base_sets * 4
    ]
    sets += [sets[0]] * 50
    rng.shuffle(sets)
    expected = {
        (i, j, len(a), len(b), len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2)
        if 2 * len(a & b) >= len(a | b)
    }

    sets_df = create_small_table(
        spark, enumerate(map(sorted, sets)), "id bigint, elements array<bigint>"
    )
    actual = [
        tuple(row) for row in find_similar_sets(sets_df, 0.5, largest_bucket).collect()
    ]
    missed = expected - set(actual)
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(missed) <= 3 and all(pair[-1] < 1 for pair in missed)


def test_pairs_sharing_only_frequent_elements_are_pruned_during_candidate_generation(
    spark, monkeypatch
):
    rng, candidates = random.Random(7), set()
    sets = [
        [*range(size // 3), *rng.sample(range(1000, 10**6), size - size // 3)]
        for size in (30, 240) * 40
    ]
    sets.append(sets[1][:120])

    def materialize_spy(df):
        materialized = materialize(df)
        if materialized.columns == ["set_id_a", "set_id_b"]:
            candidates.update(map(tuple, materialized.collect()))
        return materialized

    monkeypatch.setattr(set_similarity, "materialize", materialize_spy)
    sets_df = create_small_table(
        spark, enumerate(map(sorted, sets)), "id bigint, elements array<bigint>"
    )
    assert find_similar_sets(sets_df, 0.5).collect() == [(1, 80, 240, 120, 120, 0.5)]
    assert (1, 80) in candidates and len(candidates) < 10


def test_unrelated_sets_do_not_change_which_pairs_are_found(spark):
    similar_sets = [
        list(range(100 * (n // 2) + 4 * (n % 2), 100 * (n // 2) + 4 * (n % 2) + 12))
        for n in range(100)
    ]
    sets_df = create_small_table(
        spark, enumerate(similar_sets), "id bigint, elements array<bigint>"
    )
    unrelated_df = spark.range(1000, 40_000).select(
        "id", sequence(col("id") * 100, col("id") * 100 + 9)
    )
    expected, actual = (
        find_similar_sets(df, 0.5, bands=Bands(10, 4))
        for df in (sets_df, sets_df.union(unrelated_df))
    )
    assert 10 < expected.count() < 40
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("rows_per_tile", [1000, 7])
def test_nearest_neighbours_do_not_depend_on_tile_size(spark, rows_per_tile):
    vectors = np.random.default_rng(6).normal(size=(45, 4))
    groups = [0] * 40 + [1] * 2 + [2] * 2 + [3]
    points = create_small_table(
        spark,
        zip(range(45), groups, vectors),
        "id bigint, group int, vector array<double>",
    )
    expected = {
        (i, rank, j)
        for i in range(45)
        for rank, j in enumerate(
            [
                j
                for j in np.argsort(-vectors @ vectors[i])
                if j != i and groups[j] == groups[i]
            ][:3],
            start=1,
        )
    }
    actual = nearest_in_group(points, 3, rows_per_tile).select(
        "id", "place", "neighbour"
    )
    assert sorted(actual.collect()) == sorted(expected)
