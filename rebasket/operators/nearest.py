"""Exact nearest neighbours by dot product within groups.

Each group is split into tiles of bounded size. A task multiplies two tiles and keeps only each row's top matches,
so a large group is distributed over many tasks and its full set of pairs is never materialized as rows.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asc,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from rebasket.operators.joins import join_aggregate
from rebasket.operators.ranking import top_per_group

ROWS_PER_TILE = 2000


def nearest_in_group(
    points: DataFrame, k: int, rows_per_tile: int = ROWS_PER_TILE
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours as ``id``, ``neighbour``, ``similarity`` and ``place``.

    ``points`` must be a materialized table with a unique ``id``, a non-null ``group`` and a ``vector``.
    """

    def find_top_matches(tile_pair: pd.DataFrame) -> pd.DataFrame:
        queries = tile_pair[tile_pair.is_asking]
        candidates = tile_pair[~tile_pair.is_asking].sort_values("id")
        if queries.empty or candidates.empty:
            return pd.DataFrame()
        similarity = np.stack(queries.vector) @ np.stack(candidates.vector).T
        # Take k + 1 matches, since a point may match itself.
        top_indices = np.argsort(-similarity, axis=1, kind="stable")[:, : k + 1]
        return pd.DataFrame(
            {
                "id": np.repeat(queries.id.to_numpy(), top_indices.shape[1]),
                "neighbour": candidates.id.to_numpy()[top_indices].ravel(),
                "similarity": np.take_along_axis(
                    similarity, top_indices, axis=1
                ).ravel(),
            }
        )

    tile_counts = points.groupBy("group").agg(
        ceil(count("*") / rows_per_tile).alias("n_tiles")
    )
    tile = pmod(xxhash64("id"), "n_tiles")
    other_tile = col("other_tile")
    replicated = (
        join_aggregate(points, tile_counts, ["group"])
        .withColumn("other_tile", explode(sequence(lit(0), col("n_tiles") - 1)))
        .withColumn("is_asking", explode(lit([True, False])))
        .withColumn(
            "tiles",
            when(col("is_asking"), array(tile, other_tile)).otherwise(
                array(other_tile, tile)
            ),
        )
    )
    schema = "id bigint, neighbour bigint, similarity double"
    matches = (
        replicated.groupBy("group", "tiles")
        .applyInPandas(find_top_matches, schema)
        .where("id != neighbour")
    )
    return top_per_group(matches, ["id"], [desc("similarity"), asc("neighbour")], k)
