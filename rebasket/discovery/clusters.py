"""Customer segmentation using k-means on each user's share of purchases per department."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from rebasket.operators.ranking import top_per_group
from rebasket.operators.running import number_rows
from rebasket.sources.scratch import materialize

N_CLUSTERS = 8


def build_department_profiles(
    history: DataFrame, products: DataFrame, departments: DataFrame
) -> DataFrame:
    """Return each user's ``n_lines`` in known departments and a ``profile`` of shares by ascending department id."""
    department_index = number_rows(
        departments.select("department_id"), ["department_id"], "slot"
    )
    product_departments = materialize(
        products.join(department_index, "department_id").select("product_id", "slot")
    )
    per_user = (
        history.join(product_departments, "product_id")
        .groupBy("user_id", "slot")
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("n_lines"),
            map_from_entries(collect_list(struct("slot", "count"))).alias("counts"),
        )
    )
    profile = transform(
        sequence(lit(0), lit(departments.count() - 1)),
        lambda idx: coalesce(col("counts")[idx], lit(0)) / col("n_lines"),
    )
    return per_user.select("user_id", "n_lines", profile.alias("profile"))


def _euclidean_distance(left_col: str, right_col: str) -> Column:
    squared_diffs = zip_with(left_col, right_col, lambda a, b: (a - b) ** 2)
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def compute_centroids(assignments: DataFrame) -> DataFrame:
    """Return each cluster's size (``n_users``) and centroid (``mean_profile``)."""
    centroid = vector_to_array(Summarizer.mean(array_to_vector(col("profile"))))
    return assignments.groupBy("cluster_id").agg(
        count("*").alias("n_users"), centroid.alias("mean_profile")
    )


def with_centroid_distance(assignments: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add each user's Euclidean ``distance`` to their cluster centroid. ``centroids`` has one row per cluster."""
    joined = assignments.join(broadcast(centroids), "cluster_id")
    return joined.select(
        *assignments.columns,
        _euclidean_distance("profile", "mean_profile").alias("distance")
    )


def _fill_empty_clusters(assignments: DataFrame, n_clusters: int) -> DataFrame:
    """Reassign the profiles farthest from their centroids to empty clusters, without emptying any other cluster."""
    used_ids = {
        row.cluster_id for row in assignments.select("cluster_id").distinct().collect()
    }
    empty_ids = sorted(set(range(n_clusters)) - used_ids)
    if not empty_ids:
        return assignments
    profiles = with_centroid_distance(
        assignments.select("cluster_id", "profile").distinct(),
        compute_centroids(assignments),
    )
    sort_order = [desc("distance"), asc("profile")]
    farthest = (
        top_per_group(profiles, ["cluster_id"], sort_order, n_clusters)
        .orderBy(*sort_order)
        .collect()
    )
    max_ranks = {row.cluster_id: row.place for row in farthest}
    cluster_id = col("cluster_id")
    for new_id, row in zip(
        empty_ids, (row for row in farthest if row.place < max_ranks[row.cluster_id])
    ):
        cluster_id = when(col("profile") == lit(row.profile), new_id).otherwise(
            cluster_id
        )
    return assignments.withColumn("cluster_id", cluster_id)


def assign_clusters(
    profiles: DataFrame, n_clusters: int = N_CLUSTERS, seed: int = 42
) -> DataFrame:
    """Add a k-means ``cluster_id``. Fewer clusters are used only if there are fewer distinct profiles."""
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", lit(0))
    points = profiles.withColumn("features", array_to_vector(col("profile")))
    model = KMeans(
        k=n_clusters, maxIter=50, tol=1e-3, seed=seed, predictionCol="cluster_id"
    ).fit(points)
    return _fill_empty_clusters(model.transform(points).drop("features"), n_clusters)
