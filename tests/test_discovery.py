import itertools
import random

import numpy as np
import pytest

from rebasket.discovery import jobs, recommendations
from rebasket.discovery.clusters import assign_clusters
from rebasket.discovery.embeddings import embed_products
from rebasket.sources.scratch import create_small_table
from rebasket.sources.workspace import Workspace
from rebasket.sql import load_sql
from tests.comparing import assert_same_rows, run_sql, run_reference_sql
from tests.shops import write_shop

SHOP_FIXTURES = ["larger_dir", "awkward_dir", "empty_dir"]


@pytest.mark.parametrize("shop", SHOP_FIXTURES)
def test_similar_users_have_perfect_precision_and_high_recall(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    expected = set(
        run_reference_sql("all_similar_users", data_dir).itertuples(
            index=False, name=None
        )
    )
    actual = [tuple(row) for row in jobs.similar_users(spark, data_dir).collect()]
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(actual) >= 0.95 * len(expected)


@pytest.mark.parametrize("shop", SHOP_FIXTURES)
def test_recommendations_are_unpurchased_ranked_and_no_worse_than_popularity_baseline(
    spark, request, shop
):
    data_dir = request.getfixturevalue(shop)
    pairs = run_reference_sql("pair_features", data_dir)
    popular = list(
        pairs.product_id.value_counts()
        .sort_index()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    train = run_sql(
        "FROM train_lines JOIN shop_orders USING (order_id) WHERE eval_set = 'train'",
        data_dir,
    ).to_pandas()
    future_purchases = set(zip(train.user_id, train.product_id))

    recs = (
        jobs.new_product_recommendations(spark, data_dir)
        .toPandas()
        .sort_values("place")
    )
    assert list(recs.is_hit) == [
        pair in future_purchases for pair in zip(recs.user_id, recs.product_id)
    ]
    baseline_hits = n_personalized = 0
    for user_id, purchased in pairs.groupby("user_id").product_id.agg(set).items():
        user_recs, candidates = recs[recs.user_id == user_id], [
            product for product in popular if product not in purchased
        ]
        assert list(user_recs.place) == list(range(1, len(candidates[:10]) + 1))
        assert user_recs.product_id.is_unique and set(user_recs.product_id) <= set(
            candidates
        )
        assert user_recs.score.is_monotonic_decreasing
        baseline_hits += sum(
            (user_id, product) in future_purchases for product in candidates[:10]
        )
        n_personalized += list(user_recs.product_id) != candidates[:10]
    if shop == "larger_dir":
        assert recs.is_hit.sum() >= baseline_hits
        assert n_personalized > 0.9 * recs.user_id.nunique()


def test_recommendations_do_not_depend_on_tile_size(spark, awkward_dir, monkeypatch):
    expected = jobs.new_product_recommendations(spark, awkward_dir).drop("score")
    monkeypatch.setattr(recommendations, "PRODUCTS_PER_TILE", 7)
    assert_same_rows(
        jobs.new_product_recommendations(spark, awkward_dir).drop("score"), expected
    )


def test_clustering_assigns_users_to_nearest_centroid(spark, larger_dir, tmp_path):
    lines = run_sql(
        f"FROM ({load_sql('department_buyers')}) SEMI JOIN departments USING (department_id)",
        larger_dir,
    )
    counts = (
        lines.to_pandas()
        .pivot(index="user_id", columns="department_id", values="n_lines")
        .fillna(0)
    )
    profiles = counts.div(counts.sum(axis=1), axis=0)

    result = (
        jobs.user_clusters(spark, larger_dir, tmp_path)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    centroids = profiles.groupby(result.cluster_id).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(result.n_lines) == list(counts.sum(axis=1)) and list(
        centroids.index
    ) == list(range(8))
    assert np.allclose(
        result.distance, distances[np.arange(len(result)), result.cluster_id]
    )
    assert (distances.argmin(axis=1) == result.cluster_id).mean() >= 0.99

    stored = (
        Workspace(spark, tmp_path)
        .table("cluster_profiles")
        .read()
        .toPandas()
        .sort_values("cluster_id")
    )
    assert np.allclose(
        np.stack(stored.mean_profile), centroids
    ) and stored.n_users.sum() == len(result)


@pytest.mark.parametrize("n_profiles", [0, 1, 3, 8, 9])
def test_clusters_are_non_empty_and_identical_profiles_share_a_cluster(
    spark, n_profiles
):
    shares = [10.0 ** -(3 * i) for i in range(n_profiles)]
    rows = enumerate([share, 1 - share] for share in shares + shares[:1] * 300)
    assignments = assign_clusters(
        create_small_table(spark, rows, "user_id bigint, profile array<double>")
    )
    memberships = assignments.select("cluster_id", "profile").distinct().collect()
    assert len(memberships) == n_profiles
    assert {row.cluster_id for row in memberships} == set(range(min(n_profiles, 8)))


def test_products_with_similar_cooccurrence_have_similar_embeddings(spark):
    rng = random.Random(6)
    # Six groups of ten products each, one product (999) in every basket, and one (500) that is only bought alone.
    baskets = [
        [999, *rng.sample(range(group, group + 10), 4)]
        for group in rng.choices(range(0, 60, 10), k=1500)
    ]
    lines = [
        (order_id, product)
        for order_id, basket in enumerate([*baskets, [500, 500]])
        for product in basket
    ]
    embeddings = embed_products(
        create_small_table(spark, lines, "order_id bigint, product_id bigint"),
        dimensions=6,
    )
    vectors = {row.product_id: np.array(row.embedding) for row in embeddings.collect()}

    similarities = np.array(
        [[vectors[a] @ vectors[b] for b in range(60)] for a in range(60)]
    )
    same_group = np.arange(60)[:, None] // 10 == np.arange(60) // 10
    assert similarities[same_group].min() > similarities[~same_group].max()
    assert np.allclose(similarities.diagonal(), 1) and not vectors[500].any()


@pytest.mark.parametrize("shop, n_products", [("tiny_dir", 6), ("empty_dir", 0)])
def test_embeddings_handle_fewer_products_than_dimensions(
    spark, request, shop, n_products
):
    embeddings = jobs.product_embeddings(spark, request.getfixturevalue(shop)).collect()
    assert len(embeddings) == n_products
    assert all(
        len(row.embedding) == 32 and np.isfinite(row.embedding).all()
        for row in embeddings
    )


def test_substitutes_come_from_the_same_aisle(spark, tiny_dir):
    substitutes = (
        jobs.product_substitutes(spark, tiny_dir)
        .select("product_id", "substitute_id")
        .collect()
    )
    assert sorted(substitutes) == list(itertools.permutations([2, 3, 4], 2))


def test_interchangeable_product_is_top_ranked_substitute(spark, tmp_path):
    rng = random.Random(7)
    # Forty bundles of five products. Each basket adds exactly one of its bundle's two substitutes, all from one aisle.
    bundles = rng.choices(range(40), k=6000)
    baskets = [
        [2 * bundle + rng.randrange(2), *range(100 + 5 * bundle, 105 + 5 * bundle)]
        for bundle in bundles
    ]
    tables = {
        "prior_lines": [
            (order_id, product, 1, 0)
            for order_id, basket in enumerate(baskets)
            for product in basket
        ],
        "products": [(product, "made up", 1, 1) for product in range(80)],
    }
    substitutes = jobs.product_substitutes(spark, write_shop(tmp_path, tables)).where(
        "place = 1"
    )
    assert dict(substitutes.select("product_id", "substitute_id").collect()) == {
        n: n ^ 1 for n in range(80)
    }
