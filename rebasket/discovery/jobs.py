"""Discovery jobs that run on prior order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from rebasket.discovery import associations, clusters, embeddings, recommendations
from rebasket.evaluation.baskets import train_purchases
from rebasket.features.history import user_history
from rebasket.features.pair import PAIR_KEY_COLUMNS
from rebasket.functions.baskets import collect_product_ids
from rebasket.operators.joins import join_lookup
from rebasket.operators.set_similarity import find_similar_sets
from rebasket.sources.shop import open_shop
from rebasket.sources.workspace import Workspace

# Minimum Jaccard similarity, and minimum distinct products per user, for two users to count as neighbours.
NEIGHBOUR_SIMILARITY = 0.5
NEIGHBOUR_MIN_PRODUCTS = 10


def product_co_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least five baskets, with confidence in both directions and lift."""
    return associations.compute_co_purchases(open_shop(spark, data_dir).prior_lines)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets of any size that appear in at least 20 baskets and have at least 0.1% support."""
    return associations.mine_frequent_itemsets(open_shop(spark, data_dir).prior_lines)


def basket_completion_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules that suggest one more product for a cart with at least 50% confidence."""
    return associations.generate_association_rules(
        associations.mine_frequent_itemsets(open_shop(spark, data_dir).prior_lines)
    )


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs with similar sets of purchased products, for use as neighbours in recommendations.

    Returned values are exact. The false negative rate is about 1/60 at the threshold and zero for identical sets.
    """
    shop = open_shop(spark, data_dir)
    user_products = (
        user_history(shop.prior_lines, shop.orders)
        .groupBy(col("user_id").alias("id"))
        .agg(collect_product_ids().alias("elements"))
    )
    pairs = find_similar_sets(
        user_products.filter(size("elements") >= NEIGHBOUR_MIN_PRODUCTS),
        NEIGHBOUR_SIMILARITY,
    )
    return pairs.withColumnsRenamed(
        {"id_a": "user_a", "id_b": "user_b", "size_a": "n_a", "size_b": "n_b"}
    )


def user_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster users into eight segments by department share, and write the assignments, sizes and centroids."""
    shop = open_shop(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    history = user_history(shop.prior_lines, shop.orders)
    assignments = clusters.assign_clusters(
        clusters.build_department_profiles(history, shop.products, shop.departments)
    )
    centroids = workspace.table("cluster_profiles").replace(
        clusters.compute_centroids(assignments)
    )
    return workspace.table("user_clusters").replace(
        clusters.with_centroid_distance(assignments, centroids).drop("profile")
    )


def new_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products each user has never bought, which reorder candidates cannot cover.

    ``is_hit`` flags products that the user later bought in a train order; it does not affect the ranking.
    """
    shop = open_shop(spark, data_dir)
    recommended = recommendations.recommend_new_products(
        user_history(shop.prior_lines, shop.orders)
    )
    ground_truth = (
        train_purchases(shop)
        .select(*PAIR_KEY_COLUMNS, lit(True).alias("is_hit"))
        .distinct()
    )
    return join_lookup(recommended, ground_truth, PAIR_KEY_COLUMNS).fillna(
        {"is_hit": False}
    )


def product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 32-dimensional unit vector per product, for use as model features and for finding substitutes."""
    return embeddings.embed_products(open_shop(spark, data_dir).prior_lines)


def product_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five out-of-stock substitutes for each product from the same aisle, ranked by embedding similarity."""
    shop = open_shop(spark, data_dir)
    return embeddings.find_nearest_in_aisle(
        embeddings.embed_products(shop.prior_lines), shop.products
    )
