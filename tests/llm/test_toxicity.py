import random

import numpy as np
import pytest

from rebasket.llm import jobs
from rebasket.llm.label_model import ABSTAIN, fit_label_model
from rebasket.llm.tables import read_table
from rebasket.llm.toxicity import fit_toxicity_model
from tests.llm.corpora import EDGE_CASE_ROWS, row_multiset, make_documents, random_words

LABELS_SCHEMA = "doc_id long, toxic int"

# The toxic text in these tests is synthetic: LISTED terms are in a curated lexicon, UNLISTED terms are nonsense words.
LISTED = ["idiot", "moron", "stupid", "pathetic"]
UNLISTED = ["grobnak", "fexxil", "drutch"]


def make_corpus(seed, n_rows, toxic_terms):
    """Generate document rows and labels. Every eighth document contains words from ``toxic_terms``."""
    rng, rows = random.Random(seed), []
    for n in range(n_rows):
        words = random_words(rng, rng.randint(20, 120)) + rng.choices(
            toxic_terms, k=4 * (n % 8 == 0)
        )
        rng.shuffle(words)
        rows.append((n, " ".join(words)))
    return rows, [(n, int(n % 8 == 0)) for n in range(n_rows)]


def count_misclassified(spark, model, rows, labels):
    scores = dict(
        model.score(make_documents(spark, rows)).select("doc_id", "score").collect()
    )
    return sum((scores[doc_id] >= 0.5) != toxic for doc_id, toxic in labels)


@pytest.fixture(scope="module")
def model(spark):
    rows, labels = make_corpus(1, 800, UNLISTED)
    duplicates = [(1000 + n, f"{rows[0][1]} bystander") for n in range(400)]
    labels = (
        labels[:400]
        + [(n, 1) for n, _ in duplicates]
        + [(0, 0), (1, None), (None, 1), (9001, 0), (9008, 0)]
    )
    return fit_toxicity_model(
        make_documents(spark, rows + duplicates + EDGE_CASE_ROWS),
        make_documents(spark, labels, LABELS_SCHEMA),
    )


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(40_000) < 0.3
    accuracies = np.array([0.9, 0.85, 0.8, 0.8, 0.75, 0.65])
    votes = 2 * (y_true[:, None] == (rng.random((len(y_true), 6)) < accuracies))
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    votes = np.column_stack([votes, *[votes[:, 5]] * 3])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    label_model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))

    assert label_model.accuracies[:6] == pytest.approx(accuracies, abs=0.04)
    assert label_model.prior[1] == pytest.approx(0.3, abs=0.04)
    assert label_model.correlations[5, 6] > 20 * label_model.correlations[0, 1]
    assert (
        np.mean((label_model.posterior(votes) > 0.5) == y_true)
        > np.mean((votes.mean(axis=1) > 1) == y_true) + 0.05
    )


def test_mined_lexicon_finds_unlisted_terms_and_is_not_skewed_by_duplicates(
    spark, model
):
    assert model.lexicons["mined_words"] == sorted(UNLISTED)
    assert count_misclassified(spark, model, *make_corpus(2, 400, UNLISTED)) == 0


def test_scores_are_unchanged_when_mined_terms_exceed_broadcast_limit(spark):
    rows, labels = make_corpus(6, 400, [*UNLISTED, "idiot"])
    docs, labels = make_documents(spark, rows + EDGE_CASE_ROWS), make_documents(
        spark, labels, LABELS_SCHEMA
    )
    joined_rows, broadcast_rows = (
        fit_toxicity_model(docs, labels, max_terms=limit)
        .score(docs)
        .sort("doc_id", "score")
        .collect()
        for limit in (2, 1000)
    )
    assert {term for row in joined_rows for term in row.terms} >= set(UNLISTED)
    assert [(row.doc_id, sorted(row.terms)) for row in joined_rows] == [
        (row.doc_id, sorted(row.terms)) for row in broadcast_rows
    ]
    assert [row.score for row in joined_rows] == pytest.approx(
        [row.score for row in broadcast_rows], abs=1e-4
    )


def test_curated_lexicons_classify_correctly_without_labels(spark):
    fitted_model = fit_toxicity_model(
        make_documents(spark, make_corpus(3, 800, LISTED)[0]),
        make_documents(spark, [], LABELS_SCHEMA),
    )
    assert count_misclassified(spark, fitted_model, *make_corpus(4, 400, LISTED)) == 0


def test_edge_case_rows_score_low_and_long_text_is_scored_in_full(spark, model):
    long_text = " ".join(random_words(random.Random(5), 100_000) + UNLISTED * 1500)
    scored = model.score(
        make_documents(spark, [*EDGE_CASE_ROWS, (1, long_text)])
    ).collect()
    assert all(0 <= row.score <= 1 for row in scored)
    assert row_multiset(
        (row.doc_id, row.score >= 0.5) for row in scored
    ) == row_multiset([*((n, False) for n, _ in EDGE_CASE_ROWS), (1, True)])


def test_model_fitted_on_empty_input_scores_zero(spark):
    untrained_model = fit_toxicity_model(
        make_documents(spark, []), make_documents(spark, [], LABELS_SCHEMA)
    )
    assert untrained_model.score(make_documents(spark, [])).collect() == []
    assert {
        row.score
        for row in untrained_model.score(
            make_documents(spark, EDGE_CASE_ROWS)
        ).collect()
    } == {0}


def test_toxicity_scores_job_is_accurate_on_held_out_documents(spark, larger_dir):
    scored_df = jobs.toxicity_scores(spark, larger_dir).join(
        read_table(spark, larger_dir, "labels"), "doc_id"
    )
    confusion_matrix = row_multiset(
        scored_df.filter("held_out").select("toxic", "predicted")
    )
    assert (
        confusion_matrix[0, 1] == 0
        and confusion_matrix[1, 1] >= 2 * confusion_matrix[1, 0]
    )
