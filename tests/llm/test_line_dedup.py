import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rebasket.llm import jobs, line_dedup
from rebasket.llm.edit_join import link_groups_by_edit_distance
from rebasket.llm.line_dedup import dedup_lines, simhash_blocks, within_edits
from rebasket.llm.tables import read_table
from rebasket.sources.scratch import Scratch, create_small_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_multiset,
    make_documents,
    apply_random_edits,
    random_words,
    reference_connected_components,
)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def normalised(line):
    return " ".join(re.findall(r"[^\W_]+", line.lower()))


def similar_pairs(lines, percent=90):
    pairs = combinations(lines, 2)
    return [
        (a, b)
        for a, b in pairs
        if within_edits(a, b, max(len(a), len(b)) * (100 - percent) // 100)
    ]


def brute_force(rows):
    """Return the indices of each row's duplicate lines, using all-pairs edit distance."""
    rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0]))
    lines_by_row = {
        row: list(map(normalised, (row[1] or "").split("\n"))) for row in rows
    }
    distinct_lines = sorted(
        {line for lines in lines_by_row.values() for line in lines if line}
    )
    groups = reference_connected_components(
        distinct_lines, similar_pairs(distinct_lines)
    )
    first_seen = {}
    return {
        row: [
            n
            for n, line in enumerate(lines)
            if line and first_seen.setdefault(groups[line], (row, n)) != (row, n)
        ]
        for row, lines in lines_by_row.items()
    }


@settings(max_examples=500, deadline=None, database=None)
@given(st.text("abé", max_size=12), st.text("abé", max_size=12), st.integers(0, 8))
def test_within_edits_matches_reference_edit_distance(left, right, max_edits):
    assert within_edits(left, right, max_edits) == (
        edit_distance(left, right) <= max_edits
    )


def test_rejects_partially_overlapping_long_lines_without_bit_vectors(monkeypatch):
    rng = random.Random(6)
    # Synthetic lines of random letters.
    shared, *affixes = (
        "".join(rng.choices("abcdefghijklmnop", k=5000)) for _ in range(5)
    )
    monkeypatch.setattr(
        line_dedup, "defaultdict", lambda _: pytest.fail("bit vectors were built")
    )
    assert not within_edits(shared.join(affixes[:2]), shared.join(affixes[2:]), 1500)


def test_simhash_distance_reflects_similarity_of_long_lines():
    rng = random.Random(7)
    words = random_words(rng, 3000)
    lines = pa.array(
        [
            " ".join(line) + " "
            for line in (
                words,
                apply_random_edits(rng, words, 3),
                [f"x{n}" for n in range(3000)],
            )
        ]
    )
    original, similar, unrelated = simhash_blocks(lines, 6, 32).tolist()
    assert sum((a ^ b).bit_count() for a, b in zip(original, similar)) < 12
    assert sum((a ^ b).bit_count() for a, b in zip(original, unrelated)) > 70


def test_dedup_keeps_first_line_per_group_and_matches_brute_force(spark):
    rng = random.Random(8)
    common_lines = [random_words(rng, n_words) for n_words in (3, 20, 40, 40, 80)]

    def make_line():
        return " ".join(
            rng.choice(
                [
                    random_words(rng, 10),
                    [],
                    apply_random_edits(
                        rng, rng.choice(common_lines), rng.randint(0, 2)
                    ),
                ]
            )
        )

    rows = [
        (n, "\n".join(make_line() for _ in range(rng.randint(1, 6))))
        for n in range(200)
    ] + EDGE_CASE_ROWS
    expected_dropped = brute_force(rows)
    actual = dedup_lines(
        make_documents(spark, rows), n_blocks=8, block_bits=12
    ).collect()

    def build_expected_row(doc_id, text):
        lines = [] if text is None else text.split("\n")
        dropped = expected_dropped[doc_id, text]
        deduped_text = "\n".join(
            line for n, line in enumerate(lines) if n not in dropped
        )
        return doc_id, len(lines), tuple(dropped), text and deduped_text

    assert row_multiset(
        (n, count, tuple(dropped), text) for n, count, dropped, text in actual
    ) == row_multiset(build_expected_row(*r) for r in rows)


def test_dedup_ignores_case_punctuation_and_typo_in_long_line(spark):
    long_line = " ".join(random_words(random.Random(9), 20_000))
    rows = [
        (None, "Accept all cookies"),
        (2, f"ACCEPT  all cookies!\n--\n{long_line}x\nown"),
    ]
    rows += [(1, f"--\n{long_line}\naccept all, cookies")]
    deduped_texts = dict(
        dedup_lines(make_documents(spark, rows)).select("doc_id", "text").collect()
    )
    assert deduped_texts == {None: "", 2: "--\nown", 1: rows[2][1]}


def test_drops_near_duplicate_with_typo_in_every_word(spark):
    # The misspelt line is synthetic.
    rows = [(1, "international agreements strengthen cooperation")]
    rows += [(2, "internatonal agreemants strenghen cooperatiom")]
    assert dict(
        dedup_lines(make_documents(spark, rows)).select("doc_id", "dropped").collect()
    ) == {1: [], 2: [0]}


@pytest.mark.parametrize("percent", [90, 70])
def test_links_pairs_at_similarity_threshold_across_tiles(spark, percent):
    rng = random.Random(percent)
    alphabet = "abcdé語"
    texts = set()
    for length in [*range(1, 130), *[40] * 40]:
        line = rng.choices(alphabet, k=length)
        texts.add("".join(line))
        for n_deleted, n_inserted in ((1, 0), (0, 1), (1, 1)):
            n_edits = length * (100 - percent) // 100 + rng.randint(0, 1)
            edited = list(line)
            spacing = rng.choice([1, length // max(n_edits, 1)])
            for pos in reversed(range(0, n_edits * spacing, spacing)):
                edited[pos : pos + n_deleted] = rng.choices("xyz", k=n_inserted)
            texts.add("".join(edited))
    id_by_text = {text: n for n, text in enumerate(sorted(texts - {""}))}
    lines_df = create_small_table(
        spark,
        [(t, len(t), n) for t, n in id_by_text.items()],
        "text string, length int, group long",
    )
    with Scratch(spark) as scratch:
        actual = link_groups_by_edit_distance(
            lines_df, percent / 100, within_edits, scratch, tile_characters=2500
        ).collect()
    expected = [
        (id_by_text[a], id_by_text[b]) for a, b in similar_pairs(id_by_text, percent)
    ]
    assert reference_connected_components(
        id_by_text.values(), actual
    ) == reference_connected_components(id_by_text.values(), expected)


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents(spark, [])).collect() == []


def test_repeated_lines_job_matches_brute_force(spark, sample_dir):
    rows = list(
        map(
            tuple,
            read_table(spark, sample_dir, "documents")
            .select("doc_id", "text")
            .collect(),
        )
    )
    actual = dict(
        jobs.repeated_lines(spark, sample_dir)
        .select("doc_id", "removed_lines")
        .collect()
    )
    assert actual == {
        doc_id: dropped for (doc_id, _), dropped in brute_force(rows).items()
    }
