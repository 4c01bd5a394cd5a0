"""Detect and redact credentials: a broad regex finds candidates, and a random forest filters out false positives.

The forest is trained with MLlib on labelled findings and then compiled to a SQL expression. A scan is therefore a
single projection in the JVM: it needs no Python or shuffle, and processes each row independently.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat,
    concat_ws,
    expr,
    get,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from rebasket.llm.secret_examples import generate_synthetic_findings
from rebasket.llm.secret_features import (
    FINDING_FIELDS,
    build_dictionary,
    extract_features,
)
from rebasket.llm.tables import text_or_empty, unique_column_name, expand_struct
from rebasket.sources.scratch import Scratch

MASK = "[REDACTED]"

_PRIVATE_KEY = r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY[A-Z ]{0,8}-----[^-]*+(?:-[^-]++){0,8}-----END [A-Z ]{0,48}-----"
_PASSWORD_IN_URL = r"""(?<=:)[^\s:@/"']{4,}+(?=@[A-Za-z0-9][\w.-]*[:/])"""
_ASSIGNED_VALUE = (
    r"""(?<=[=:]|[=:][ "']|[=:] ["'])(?!//)[\w!#$%&*+./?@^~-]{7,}[\w!#$%&*+/?@^~-]"""
)
_LONG_TOKEN = r"[\w+/-]{16,}+(?:\.[\w-]{8,}+){0,2}"

# The shared lookbehind rejects most positions with a single check.
CANDIDATE_PATTERN = rf"{_PRIVATE_KEY}|(?<![\w+/-])(?:{_PASSWORD_IN_URL}|{_ASSIGNED_VALUE}|{_LONG_TOKEN})"

_CONTEXT_CHARS = 48


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the lines of an MLlib tree's debug string to a SQL expression over the feature array ``x``."""
    line = next(lines).strip()
    if not (split := re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line)):
        return f"{line.removeprefix('Predict: ')}d"
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return f"if(x[{split[1]}] <= {split[2]}d, {left_sql}, {right_sql})"


def forest_to_sql(forest: RandomForestClassificationModel) -> str:
    """Return a SQL expression for the fraction of trees that classify the feature array ``x`` as a secret."""
    trees = ", ".join(
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in forest.trees
    )
    return f"aggregate(array({trees}), 0d, (votes, vote) -> votes + vote) / {len(forest.trees)}"


def _features(finding: Column, dictionary: Sequence[str]) -> Column:
    return array(*extract_features(finding, dictionary).values())


def _candidate_with_context(candidate: Column, place: Column) -> Column:
    """Add context to the candidate at index ``place``. ``gaps`` holds the text around and between ``candidates``."""
    before = concat_ws("", get("candidates", place - 1), col("gaps")[place])
    return struct(
        candidate.alias("candidate"),
        right(before, lit(_CONTEXT_CHARS)).alias("before"),
        left(col("gaps")[place + 1], lit(_CONTEXT_CHARS)).alias("after"),
        "path",
    )


def _secret_spans(threshold: float) -> Column:
    """Accumulate gap and candidate lengths to locate the candidates whose ``scores`` are at least ``threshold``."""

    def accumulate(acc: Column, score: Column) -> Column:
        start = acc["end"] + length(col("gaps")[acc["place"]])
        end = start + length(col("candidates")[acc["place"]])
        span = struct(start.alias("start"), end.alias("end"), score.alias("score"))
        spans = when(score >= threshold, concat(acc["spans"], array(span))).otherwise(
            acc["spans"]
        )
        return struct(
            (acc["place"] + 1).alias("place"), end.alias("end"), spans.alias("spans")
        )

    empty_spans = (
        array()
        .cast("array<struct<start: int, end: int, score: double>>")
        .alias("spans")
    )
    return aggregate(
        "scores",
        struct(lit(0).alias("place"), lit(0).alias("end"), empty_spans),
        accumulate,
    )["spans"]


@dataclass(frozen=True)
class SecretScanner:
    dictionary: Sequence[str]
    forest: str

    def scan(
        self, docs: DataFrame, path_col: str = "source", threshold: float = 0.5
    ) -> DataFrame:
        """Add ``n_candidates``, the ``secrets`` as half-open character spans with a score, and the ``redacted`` text.

        ``path_col`` names the column holding each text's source. A score equal to ``threshold`` counts as a secret.

        A null text has no candidates and stays null, and a null path is treated as empty. All rows, including
        duplicates, and all other columns are preserved; existing columns with the three output names are replaced.
        Empty input gives an empty result.
        """
        df = docs.select(
            struct("*").alias("row"),
            col(path_col).cast("string").alias("path"),
            regexp_extract_all(text_or_empty(), lit(CANDIDATE_PATTERN), 0).alias(
                "candidates"
            ),
        )
        gaps = when(
            size("candidates") > 0, F.split("row.text", CANDIDATE_PATTERN)
        ).otherwise(array("row.text"))
        features = transform(
            transform("candidates", _candidate_with_context),
            lambda finding: _features(finding, self.dictionary),
        )
        df = df.withColumn("gaps", gaps).withColumn("features", features)
        df = df.withColumn("scores", expr(f"transform(features, x -> {self.forest})"))

        masked = zip_with(
            "candidates",
            "scores",
            lambda text, score: when(score < threshold, text).otherwise(MASK),
        )
        redacted = array_join(
            zip_with("gaps", masked, lambda gap, value: concat_ws("", gap, value)), ""
        )
        result = struct(
            size("candidates").alias("n_candidates"),
            _secret_spans(threshold).alias("secrets"),
            when(col("row.text").isNotNull(), redacted).alias("redacted"),
        )
        result_col = unique_column_name(docs, "scan")
        return expand_struct(
            df.select("row.*", result.alias(result_col)), col(result_col)
        ).drop(result_col)


def fit_secret_scanner(
    docs: DataFrame,
    findings: DataFrame | None = None,
    n_trees: int = 32,
    max_words: int = 5000,
) -> SecretScanner:
    """Train on reviewed ``findings``, falling back to ``generate_synthetic_findings`` if there are none.

    A finding has a ``candidate``, the text ``before`` and ``after`` it, a ``path``, and ``is_secret`` as 0 or 1; one
    without a candidate or label is skipped. The dictionary uses the ``max_words`` most frequent words in ``docs``.
    """
    spark = docs.sparkSession
    dictionary = build_dictionary(docs, max_words)
    is_valid = "candidate IS NOT NULL AND int(is_secret) IN (0, 1)"
    with Scratch(spark) as scratch:
        if findings is None or findings.filter(is_valid).isEmpty():
            findings = scratch.store(generate_synthetic_findings(spark, dictionary))
        features = array_to_vector(_features(struct(*FINDING_FIELDS), dictionary))
        examples = findings.filter(is_valid).select(
            features.alias("features"), expr("double(is_secret) AS label")
        )
        forest = RandomForestClassifier(
            numTrees=n_trees, maxDepth=9, featureSubsetStrategy="onethird", seed=1
        )
        return SecretScanner(
            dictionary, forest_to_sql(forest.fit(scratch.store(examples)))
        )
