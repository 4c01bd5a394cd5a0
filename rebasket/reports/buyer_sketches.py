"""Approximate distinct buyer counts from HyperLogLog sketches, which are compact, storable and mergeable."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    struct,
)

from rebasket.features.catalog import with_product_columns
from rebasket.functions.counts import zero_if_null, total

# 2 ** 13 registers: at most 8 KiB per sketch, for a standard error of about 1.2%.
SKETCH_BITS = 13


def product_sketches(history: DataFrame) -> DataFrame:
    """Compute the exact ``n_lines`` and an HLL sketch of ``buyers`` for each product."""
    return history.groupBy("product_id").agg(
        count("*").alias("n_lines"),
        hll_sketch_agg("user_id", SKETCH_BITS).alias("buyers"),
    )


def estimate_buyers(sketches: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up line counts and estimated buyers by product, aisle, department and overall, without scanning lines.

    ``sketches`` may contain several rows per product, such as one per day.
    """
    merged_sketch = hll_union_agg("buyers")
    # Union the sketch with itself so the estimate uses only its registers and is independent of insertion order.
    measures = (
        total("n_lines").alias("n_lines"),
        zero_if_null(
            hll_sketch_estimate(hll_union(merged_sketch, merged_sketch))
        ).alias("approx_buyers"),
    )
    groups = (
        struct(lit(grain).alias("grain"), col(f"{grain}_id").alias("group_id"))
        for grain in ("product", "aisle", "department")
    )
    enriched = with_product_columns(sketches, products, "aisle_id", "department_id")
    exploded = enriched.select(inline(array(*groups)), "n_lines", "buyers").dropna(
        subset="group_id"
    )
    grand_total = sketches.agg(
        lit("total").alias("grain"), lit(0).cast("bigint").alias("group_id"), *measures
    )
    return exploded.groupBy("grain", "group_id").agg(*measures).unionByName(grand_total)
