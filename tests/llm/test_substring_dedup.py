import random
from collections import Counter

import pytest

from rebasket.llm import jobs
from rebasket.llm.substring_dedup import remove_duplicate_substrings
from rebasket.llm.suffix_trees import find_hot_prefixes, build_suffix_leaves
from rebasket.sources.scratch import create_small_table
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_multiset,
    make_documents,
    apply_random_edits,
    random_words,
    run_reference_sql,
)


def brute_force(rows, width):
    texts = [(text or "").encode().split() for _, text in rows]
    ngrams_by_doc = [
        [tuple(words[pos : pos + width]) for pos in range(len(words) - width + 1)]
        for words in texts
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, texts, ngrams_by_doc):
        removed = {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(width)
        }
        yield doc_id, len(words), len(removed), b" ".join(
            w for pos, w in enumerate(words) if pos not in removed
        ).decode()


@pytest.mark.parametrize("width", [1, 7])
def test_dedup_matches_brute_force_with_small_groups_and_multiple_passes(spark, width):
    rng = random.Random(width)
    passage = random_words(rng, 12)
    original = random_words(rng, 80)
    texts = [
        random_words(rng, rng.randint(0, 9))
        + passage
        + random_words(rng, rng.randint(0, 2))
        for _ in range(120)
    ]
    texts += [apply_random_edits(rng, original, 6) for _ in range(20)] + [
        rng.choices("ab", k=20) for _ in range(6)
    ]
    texts += [
        ["x"] * width,
        ["y"] * (width + 1),
        ["p", "q"] * 60,
        original[:width],
        original[30 : 29 + width],
    ]
    rows = [
        (n, rng.choice([" ", "\n\t"]).join(words)) for n, words in enumerate(texts)
    ] + EDGE_CASE_ROWS
    deduped_df = remove_duplicate_substrings(
        make_documents(spark, rows), width, group_leaves=20, wave_bytes=50_000
    )
    assert row_multiset(deduped_df.drop("removed")) == row_multiset(
        brute_force(rows, width)
    )


def test_duplicate_at_end_of_long_text_is_removed_as_one_span(spark):
    words = [f"w{n}" for n in range(200_000)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(["before", *words[-60:], "after"])),
        (3, " ".join(words[100:149])),
    ]
    spans = {
        row.doc_id: row.removed
        for row in remove_duplicate_substrings(make_documents(spark, rows)).collect()
    }
    assert spans == {1: [(199_940, 200_000)], 2: [(1, 61)], 3: []}


def test_only_hot_prefixes_are_extended(spark):
    rows = [(n, 0, f"the same start {n} and more".encode()) for n in range(200)] + [
        (-1, 0, b"a b c d e f")
    ]
    passages_df = create_small_table(
        spark, rows, "text_id long, position long, text binary"
    )
    levels = find_hot_prefixes(passages_df, depth=6, max_leaves=10)
    assert [len(level) for level in levels] == [1, 1, 0]
    group_sizes = (
        build_suffix_leaves(
            passages_df, 6, spark.sparkContext.broadcast(levels), 20, range(20)
        )
        .groupBy("group")
        .count()
        .collect()
    )
    assert (
        sum(size for _, size in group_sizes) == 201
        and max(size for _, size in group_sizes) < 25
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents(spark, [])).count() == 0


def test_repeated_passages_job_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        jobs.repeated_passages(spark, sample_dir),
        run_reference_sql("repeated_passages", sample_dir),
    )
