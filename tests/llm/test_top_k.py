import random

import pytest
from pyspark.sql.functions import col

from rebasket.llm import jobs
from rebasket.llm.top_k import quantize, find_top_k_matches
from rebasket.sources.scratch import create_small_table
from tests.comparing import assert_same_rows
from tests.llm.corpora import row_multiset, make_documents, run_reference_sql

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force(queries, corpus, k):
    def filter_valid(rows):
        return [
            (vec_id, vector)
            for vec_id, vector in rows
            if vec_id is not None and vector is not None and None not in vector
        ]

    def clamped_dot_product(left, right):
        return max(min(sum(x * y for x, y in zip(left, right)), 2**63 - 1), 1 - 2**63)

    for query_id, query in filter_valid(queries):
        ranked = sorted(
            (-clamped_dot_product(query, vector), vec_id)
            for vec_id, vector in filter_valid(corpus)
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize("unit, k", [(1, 5), (2**28 + 1, 500), (2**40, 3)])
def test_tiled_top_k_matches_brute_force_with_ties_and_edge_cases(spark, unit, k):
    rng = random.Random(k)
    rows = [
        (n, [unit * rng.randint(-1, 1) + rng.randint(0, 1) for _ in range(4)])
        for n in range(150)
    ]
    rows += [
        (200, None),
        (201, [1, None]),
        (202, []),
        (203, [3] * 9),
        (None, [5] * 4),
        rows[0],
        (1, [2, 0, 2, 0]),
    ]
    queries = rows[:12] + rows[150:]
    matches_df = find_top_k_matches(
        make_documents(spark, queries, VECTORS_SCHEMA),
        make_documents(spark, rows, VECTORS_SCHEMA),
        k,
        5,
        12,
        fan_in=3,
    )
    assert row_multiset(matches_df) == row_multiset(brute_force(queries, rows, k))


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.0001], [float("nan")], [float("-inf")], [1.0, None], None]
    quantized_df = create_small_table(spark, zip(vectors), "v array<float>").select(
        quantize(col("v"), 1024)
    )
    assert [row[0] for row in quantized_df.collect()] == [
        [512, -1],
        None,
        None,
        None,
        None,
    ]


def test_empty_input_or_self_match_returns_no_rows(spark):
    single_df = make_documents(spark, [(1, [1])], VECTORS_SCHEMA)
    empty_df = make_documents(spark, [], VECTORS_SCHEMA)
    assert (
        find_top_k_matches(single_df, empty_df).count()
        == find_top_k_matches(empty_df, single_df).count()
        == find_top_k_matches(single_df, single_df).count()
        == 0
    )


def test_nearest_embeddings_job_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        jobs.nearest_embeddings(spark, sample_dir),
        run_reference_sql("nearest_embeddings", sample_dir),
    )
