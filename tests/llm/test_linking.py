import random

from pyspark.sql import functions as F

from rebasket.llm.components import find_connected_components
from rebasket.llm.linking import link_buckets
from rebasket.sources.scratch import Scratch, create_small_table
from tests.llm.corpora import reference_connected_components

POSTINGS_SCHEMA = "bucket long, node long, rank int, traits long"


def drop_self_links(leaders):
    return {node: leader for node, leader in leaders.items() if node != leader}


def test_finds_chain_and_star_components_spanning_multiple_tasks(spark):
    rng = random.Random(2)
    chain = rng.sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((500, n) for n in range(100, 200)), (700, 700)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)]
    with Scratch(spark) as scratch:
        actual = find_connected_components(
            create_small_table(spark, edges, "a long, b long"), scratch, max_edges=8
        ).collect()
    expected = drop_self_links(
        reference_connected_components({node for edge in edges for node in edge}, edges)
    )
    assert sorted(map(tuple, actual)) == sorted(expected.items())


def test_tiles_find_links_missed_by_leader_comparisons(spark):
    positions = dict(enumerate(random.Random(3).sample(range(200), 90)))
    postings_df = create_small_table(
        spark,
        [(0, node, 0, position) for node, position in positions.items()],
        POSTINGS_SCHEMA,
    )
    with Scratch(spark) as scratch:
        result = link_buckets(
            postings_df,
            lambda a, b: F.abs(a - b) <= 2,
            lambda pairs: pairs,
            scratch,
            tile_size=8,
        )
        actual = dict(result.groups.collect())
    edges = [
        (a, b)
        for a in positions
        for b in positions
        if abs(positions[a] - positions[b]) <= 2
    ]
    assert actual == drop_self_links(reference_connected_components(positions, edges))


def test_link_count_is_linear_for_large_groups_in_one_bucket(spark):
    postings_df = create_small_table(
        spark, [(0, node, 0, node % 4) for node in range(4000)], POSTINGS_SCHEMA
    )
    with Scratch(spark) as scratch:
        links_df, groups_df = link_buckets(
            postings_df, lambda a, b: a == b, lambda pairs: pairs, scratch, tile_size=64
        )
        assert dict(groups_df.collect()) == {node: node % 4 for node in range(4, 4000)}
        assert links_df.count() <= 2 * 4000
