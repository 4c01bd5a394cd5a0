import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, count, expr

from rebasket.llm import jobs
from rebasket.llm.kneser_ney import (
    ALPHABET_SIZE,
    cross_entropies,
    fit_character_models,
    ngram_probabilities,
)
from rebasket.llm.language_id import fit_language_identifier
from rebasket.llm.tables import read_table
from tests.llm.corpora import EDGE_CASE_ROWS, row_multiset, make_documents, random_words

LABELLED_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "ka": "ka lo mi nu pe ra",
    "st": "st ein ung ch er ü",
    "ж": "жи ма но ри ту",
}


def make_labelled_rows(seed, n_rows):
    rng = random.Random(seed)
    langs = rng.choices(list(SYLLABLES), k=n_rows)
    return [
        (n, " ".join(random_words(rng, rng.randint(8, 60), SYLLABLES[lang])), lang)
        for n, lang in enumerate(langs)
    ]


def trigrams(text):
    return [
        f"  {word} "[i : i + 3] for word in text.split() for i in range(len(word) + 1)
    ]


def reference_probability(counts, ngram):
    if not ngram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = reference_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    n1, n2 = (list(counts.values()).count(frequency) + 1 for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    successor_counts = [n for seen, n in counts.items() if seen[:-1] == ngram[:-1]]
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


@pytest.fixture(scope="module")
def identifier(spark):
    rows = make_labelled_rows(1, 300) + [
        (-1, None, "ka"),
        (-2, "ka lo", None),
        (-3, "123", "digits"),
    ]
    return fit_language_identifier(make_documents(spark, rows, LABELLED_SCHEMA))


def test_cross_entropy_matches_reference_formula(spark):
    train_text = make_labelled_rows(2, 1)[0][1]
    test_text = "kalo minu qé ra жима stein"
    models = fit_character_models(
        make_documents(spark, [(0, train_text.upper() + "!", "one")], LABELLED_SCHEMA),
        3,
        10_000,
    )
    entropies, n_symbols = cross_entropies(
        [models.in_memory["one"]], 3, pa.array([test_text])
    )
    expected = [
        -np.log2(reference_probability(Counter(trigrams(train_text)), ngram))
        for ngram in trigrams(test_text)
    ]
    assert (n_symbols[0], entropies[0, 0]) == (
        len(expected),
        pytest.approx(np.mean(expected)),
    )


def test_model_caps_in_memory_ngrams_stores_all_ngrams_and_is_normalized(spark):
    rows = make_labelled_rows(3, 50)
    expected_ngrams = {
        (lang, ngram[start:])
        for _, text, lang in rows
        for ngram in trigrams(text)
        for start in range(3)
    }
    capped_models = fit_character_models(
        make_documents(spark, rows, LABELLED_SCHEMA), 3, 120
    )
    assert (
        sum(len(model.grams) for model in capped_models.in_memory.values())
        <= 120
        < len(expected_ngrams)
    )
    assert row_multiset(capped_models.table.select("lang", "gram")) == row_multiset(
        expected_ngrams
    )
    models = list(
        fit_character_models(
            make_documents(spark, rows, LABELLED_SCHEMA), 3, len(expected_ngrams)
        ).in_memory.values()
    )
    assert sum(len(model.grams) for model in models) == len(expected_ngrams)
    for context in ("  ", "ka", "zz"):
        ngrams = np.array(
            [[*map(ord, context), code_point] for code_point in range(ALPHABET_SIZE)],
            np.uint32,
        )
        assert ngram_probabilities(models, ngrams).sum(axis=1) == pytest.approx(1)


def test_low_resource_language_predictions_are_independent_of_broadcast_limit(spark):
    rows = [*make_labelled_rows(3, 50), (-1, "το γρήγορο καφέ αλεπού", "el")]
    train_df = make_documents(spark, rows, LABELLED_SCHEMA)
    docs = make_documents(spark, [row[:2] for row in rows] + EDGE_CASE_ROWS)
    join_predictions, broadcast_predictions = (
        fit_language_identifier(train_df, max_grams=limit)
        .identify(docs)
        .sort("doc_id", "text")
        .collect()
        for limit in (120, 10_000)
    )
    assert [
        (row.lang_pred, row.rejected) for row in join_predictions if row.doc_id == -1
    ] == [("el", False)]
    assert [row.asDict() for row in join_predictions] == [
        pytest.approx(row.asDict()) for row in broadcast_predictions
    ]


def test_identifies_language_of_unseen_documents_from_full_text(spark, identifier):
    rows = make_labelled_rows(4, 200) + [
        (-1, "stein " * 2000 + "kalo minu " * 100_000, "ka")
    ]
    predictions = (
        identifier.identify(make_documents(spark, rows, LABELLED_SCHEMA))
        .drop("text")
        .collect()
    )
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 and not row.rejected
        for row in predictions
    )
    assert {row.result for row in predictions} == {"stray"}


def test_rejects_unknown_languages_and_texts_without_letters(spark, identifier):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "12 + 3 = 15 ́"),
        (2, "το γρήγορο καφέ αλεπού"),
        (3, "x" * 300_000),
    ]
    predictions = identifier.identify(make_documents(spark, rows))
    assert row_multiset(predictions.select("doc_id", "text")) == row_multiset(rows)
    assert (
        predictions.filter("NOT rejected OR NOT score BETWEEN 0 AND 0.5").count() == 0
    )
    assert {
        row.doc_id for row in predictions.filter("lang_pred = 'und'").collect()
    } == {1, 9001, 9002, 9003}


def test_breaks_language_ties_alphabetically(spark):
    docs = make_documents(
        spark, [(1, "same text", "b"), (2, "same text", "a")], LABELLED_SCHEMA
    )
    assert {
        row.lang_pred for row in fit_language_identifier(docs).identify(docs).collect()
    } == {"a"}


def test_empty_training_set_predicts_undetermined_language(spark):
    untrained = fit_language_identifier(make_documents(spark, [], LABELLED_SCHEMA))
    assert untrained.identify(make_documents(spark, [])).collect() == []
    predictions = untrained.identify(make_documents(spark, [(1, "text"), (2, None)]))
    assert row_multiset(
        predictions.select("lang_pred", "score", "rejected")
    ) == row_multiset([("und", 0, False), ("und", 0, True)])


def test_job_is_accurate_on_held_out_documents(spark, larger_dir):
    predictions = jobs.document_languages(spark, larger_dir).join(
        read_table(spark, larger_dir, "documents"), "doc_id"
    )
    accuracy_expr, rejection_rate_expr = (
        avg(expr(flag).cast("int")) for flag in ("lang = lang_pred", "rejected")
    )
    n_rows, accuracy, rejection_rate = (
        predictions.filter("held_out")
        .agg(count("*"), accuracy_expr, rejection_rate_expr)
        .first()
    )
    assert n_rows > 300 and accuracy > 0.98 and rejection_rate < 0.01
