import random
import re
import string

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col, size, struct

from rebasket.llm import jobs
from rebasket.llm.secret_features import extract_features
from rebasket.llm.secret_scan import MASK, fit_secret_scanner, forest_to_sql
from rebasket.llm.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_multiset,
    make_documents,
    physical_plan,
    random_words,
)

SOURCED_DOCS_SCHEMA = "doc_id long, text string, source string"
FINDINGS_SCHEMA = (
    "candidate string, before string, after string, path string, is_secret int"
)

# All credentials in this module are fake, generated from random characters.
RNG = random.Random(10)


def random_string(length, alphabet=string.ascii_letters + string.digits):
    return "".join(RNG.choices(alphabet, k=length))


HEX = "0123456789abcdef"
SECRETS = [
    ("née ", "AKIA" + random_string(16, string.ascii_uppercase + "234567"), " leaked"),
    ('token = "', random_string(40, HEX), '"'),
    ("AWS_SECRET_ACCESS_KEY=", random_string(40), "\n"),
    ("pushed with ", "ghp_" + random_string(36), "."),
    ("postgres://admin:", random_string(14), "@db.internal:5432/shop"),
    ("password: ", "Winter!" + random_string(6), "\nuser: kim"),
    (
        "",
        f"-----BEGIN RSA PRIVATE KEY-----\n{random_string(64)}\n{random_string(64)}\n-----END RSA PRIVATE KEY-----",
        "\n",
    ),
]
NON_SECRETS = [
    f"fixed in commit {random_string(40, HEX)} yesterday",
    f"sha256: {random_string(64, HEX)}",
    "request_id=3f2c1a9e-7b4d-4c1e-9a55-0d6b2f8e41c7",
    'api_key = "your_api_key_goes_here"',
    "token = xxxxxxxxxxxxxxxxxxxxxxxx",
    "see DefaultRequestHandlerFactory and Donaudampfschifffahrtsgesellschaft",
    "order 4000123412341234 was sent",
]


@pytest.fixture(scope="module")
def scanner(spark):
    return fit_secret_scanner(
        make_documents(
            spark,
            [(1, " ".join(random_words(random.Random(0), 3000))), *EDGE_CASE_ROWS],
        )
    )


def test_redacts_secret_spans_and_ignores_non_secrets(spark, scanner):
    texts = ["".join(parts) for parts in SECRETS] + NON_SECRETS
    scanned_df = scanner.scan(
        make_documents(
            spark,
            [(n, text, None) for n, text in enumerate(texts)],
            SOURCED_DOCS_SCHEMA,
        )
    )
    rows = sorted(scanned_df.collect())
    assert [row.redacted for row in rows] == [
        before + MASK + after for before, _, after in SECRETS
    ] + NON_SECRETS
    assert [row.text[start:end] for row in rows for start, end, _ in row.secrets] == [
        parts[1] for parts in SECRETS
    ]
    assert all(row.n_candidates and row.row == "stray" for row in rows)


def test_preserves_edge_case_rows_and_scans_long_text_in_full(spark, scanner):
    long_text = ("plain words " * 40_000 + "".join(SECRETS[1]) + " ") * 3
    scanned_df = scanner.scan(
        make_documents(
            spark,
            [(*row, "web") for row in (*EDGE_CASE_ROWS, (1, long_text))],
            SOURCED_DOCS_SCHEMA,
        )
    )
    expected = [(n, text, 0) for n, text in EDGE_CASE_ROWS] + [
        (1, long_text.replace(SECRETS[1][1], MASK), 3)
    ]
    assert row_multiset(
        scanned_df.select("doc_id", "redacted", size("secrets"))
    ) == row_multiset(expected)


def test_scan_plan_has_no_python_udf_or_shuffle(spark, scanner, sample_dir):
    plan = physical_plan(scanner.scan(read_table(spark, sample_dir, "documents")))
    assert not re.search("Python|Arrow|Exchange", plan)


def test_scanner_learns_from_reviewed_findings_with_empty_corpus(spark):
    findings = [
        (random_string(30), "key=", None, path, int(path == ".env"))
        for path in (".env", "tests/a.py") * 100
    ]
    reviewed_df = make_documents(
        spark,
        [*findings, (None, "", "", "", 1), ("x", "", "", "", None)],
        FINDINGS_SCHEMA,
    )
    fitted_scanner = fit_secret_scanner(
        make_documents(spark, []), reviewed_df, n_trees=15
    )
    docs_df = make_documents(
        spark,
        [
            (1, f"key={random_string(30)}", "app/.env"),
            (2, f"key={random_string(30)}", "tests/b.py"),
        ],
        SOURCED_DOCS_SCHEMA,
    )
    assert dict(
        fitted_scanner.scan(docs_df).select("doc_id", size("secrets")).collect()
    ) == {1: 1, 2: 0}
    assert (
        fitted_scanner.scan(make_documents(spark, [], SOURCED_DOCS_SCHEMA)).collect()
        == []
    )


def test_dictionary_coverage_counts_overlapping_words_once(spark):
    finding_df = make_documents(
        spark, [("TheMessXX9", "", "", "", 0)], FINDINGS_SCHEMA
    ).select(struct("*").alias("finding"))
    coverage = extract_features(col("finding"), ["the", "them", "mess"])[
        "dictionary_coverage"
    ]
    assert finding_df.select(coverage).first()[0] == 0.7


def test_forest_sql_matches_mean_tree_vote(spark):
    df = spark.range(300).selectExpr(
        "array(rand(1), rand(2) * 1e-9, -rand(3)) AS x", "double(id % 2) AS label"
    )
    df = df.withColumn("features", array_to_vector(col("x")))
    forest = RandomForestClassifier(numTrees=3, seed=1).fit(df)
    for features, vote_fraction in df.selectExpr(
        "features", forest_to_sql(forest)
    ).take(40):
        assert vote_fraction == sum(tree.predict(features) for tree in forest.trees) / 3


def test_secret_findings_job_detects_only_token_assignments(spark, larger_dir):
    rows = (
        jobs.secret_findings(spark, larger_dir)
        .join(read_table(spark, larger_dir, "documents"), "doc_id")
        .collect()
    )
    actual = {
        (row.doc_id, row.text[start:end])
        for row in rows
        for start, end, _ in row.secrets
    }
    assert actual and actual == {
        (row.doc_id, token)
        for row in rows
        for token in re.findall(r'token = "(\w+)"', row.text)
    }
