import random
from itertools import combinations

import pytest

from rebasket.llm import jobs
from rebasket.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from rebasket.llm.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_multiset,
    make_documents,
    apply_random_edits,
    random_words,
    reference_connected_components,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(rows, width, threshold_pct):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    shingle_sets = [shingles(text, width) for _, text in rows]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if not a.isdisjoint(b) and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    roots = reference_connected_components(range(len(rows)), edges)
    return [
        (rows[node][0], len(shingle_sets[node]), rows[root][0])
        for node, root in roots.items()
    ]


@pytest.mark.parametrize("width, percent, max_common", [(4, 85, 1000), (1, 60, 10)])
def test_components_and_edges_match_brute_force(spark, width, percent, max_common):
    rng = random.Random(width)
    base_words, boilerplate, texts = (
        random_words(rng, 100),
        random_words(rng, 40),
        [random_words(rng, 90)],
    )
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    texts += [
        apply_random_edits(rng, base_words, rng.randint(0, 4)) for _ in range(150)
    ]
    texts += [boilerplate + random_words(rng, rng.randint(1, 25)) for _ in range(60)]
    texts += [
        ["Two", "WORDS"],
        ["two", "words"],
        ["É", "x"],
        ["é", "x"],
        ["la"] * 5,
        ["la"] * 50,
    ]
    rng.shuffle(texts)
    rows = [
        (doc_id, " ".join(words)) for doc_id, words in enumerate(texts)
    ] + EDGE_CASE_ROWS

    members, edges = find_near_duplicates(
        make_documents(spark, rows), width, percent / 100, max_common
    )
    assert row_multiset(
        members.select("doc_id", "n_shingles", "component_id")
    ) == row_multiset(brute_force(rows, width, percent))
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    for a, b, n_shared, n_union in edges.collect():
        assert (n_shared, n_union) == (
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )


def test_all_links_returns_every_edge_between_distinct_texts(spark):
    rng = random.Random(12)
    base_words = random_words(rng, 100)
    texts = sorted(
        {
            " ".join(apply_random_edits(rng, base_words, rng.randint(1, 3)))
            for _ in range(300)
        }
    )
    shingle_sets = [shingles(text, 5) for text in texts]
    expected = [
        [i, j]
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    ]
    edges = find_near_duplicates(
        make_documents(spark, enumerate(texts * 2)), all_links=True
    ).links
    assert sorted(sorted(edge[:2]) for edge in edges.collect()) == expected


def test_keeps_one_row_per_component_with_inclusive_threshold(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{n}" for n in range(n_shingles + 4))

    rows = [
        (2, make_text("a", 50_000)),
        (1, make_text("a", 40_000)),
        (3, make_text("b", 100)),
        (4, make_text("b", 79)),
    ]
    docs = make_documents(spark, rows + EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert row_multiset(deduplicated_df.select("doc_id", "text")) == row_multiset(
        {*rows[1:], *EDGE_CASE_ROWS}
    )


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0


def test_job_matches_brute_force(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert row_multiset(
        jobs.near_duplicate_components(spark, sample_dir)
    ) == row_multiset(brute_force(rows, 4, 85))
