"""Numeric features of a candidate secret and its context. Every feature is a column expression."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    explode,
    greatest,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    substring,
)

from rebasket.llm.expressions import let, literal_lookup
from rebasket.llm.tables import select_most_frequent
from rebasket.sources.scratch import Scratch

FINDING_FIELDS = ("candidate", "before", "after", "path")

# Words commonly used in source code identifiers.
CODE_WORDS = (
    "access account api array base buffer build cache class client config context count create data default delete "
    "error event example factory file format get handler header here index input item key list load local main "
    "manager message model name node number object output path read request response result secret server service "
    "set size state string table test text time token type update user value version view write your"
).split()

# Credential prefixes of well-known services.
_KNOWN_SECRET_PREFIX = (
    r"^(?:(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|npm_|hf_|eyJ"
    r"|-----BEGIN)"
)
_PLACEHOLDER = r"(?i)example|sample|dummy|placeholder|changeme|redacted|your[_ -]|x{6}|0{8}|\*{4}|^\$\w+$"
_NAME_VALUE_SEPARATOR = r"(?:\W{1,3}is)?\W{0,6}$"
_SECRET_NAME = rf"(?i)(?:secret|token|passw(?:or)?d|pwd|key|credentials?|bearer|auth){_NAME_VALUE_SEPARATOR}"
_HARMLESS_NAME = rf"(?i)(?:commit|sha\d*|md5|checksum|digest|hash|etag|id|revision|version|path|file){_NAME_VALUE_SEPARATOR}"
_SHORTEST_WORD, _LONGEST_WORD = 3, 8


def build_dictionary(docs: DataFrame, max_words: int) -> list[str]:
    """Return ``CODE_WORDS`` plus up to ``max_words`` of the most frequent short lowercase words in ``text``."""
    word_pattern = rf"(?<![^ \n])[a-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}+(?![^ \n.,])"
    words = docs.select(
        explode(regexp_extract_all("text", lit(word_pattern), 0)).alias("word")
    )
    with Scratch(docs.sparkSession) as scratch:
        top_words = select_most_frequent(
            scratch.store(words.groupBy("word").count()), max_words
        ).collect()
    return sorted({*CODE_WORDS, *(row.word for row in top_words)})


def _count_dictionary_characters(value: Column, dictionary: Sequence[str]) -> Column:
    """Count the characters covered by at least one dictionary word, ignoring case."""
    word_length = literal_lookup({word: len(word) for word in dictionary})

    def count_covered(text: Column) -> Column:
        def accumulate(acc: Column, pos: Column) -> Column:
            lengths = range(_LONGEST_WORD, _SHORTEST_WORD - 1, -1)
            match_length = coalesce(
                *(
                    word_length(substring(text, pos, lit(n)).cast("string"))
                    for n in lengths
                )
            )

            def update_coverage(covered_end: Column) -> Column:
                n_covered = acc["covered"] + (pos < covered_end).cast("int")
                return struct(covered_end.alias("reach"), n_covered.alias("covered"))

            return let(greatest(acc["reach"], pos + match_length), update_coverage)

        initial = struct(lit(0).alias("reach"), lit(0).alias("covered"))
        return aggregate(sequence(lit(1), F.length(text)), initial, accumulate)[
            "covered"
        ]

    return let(lower(value).cast("binary"), count_covered)


def extract_features(finding: Column, dictionary: Sequence[str]) -> dict[str, Column]:
    """Extract features from a struct of ``candidate``, the text ``before`` and ``after`` it, and its file ``path``."""
    value, before, after, path = (
        coalesce(finding[name], lit("")) for name in FINDING_FIELDS
    )
    length = greatest(F.length(value), lit(1))

    def match_rate(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    features = {
        "length": length,
        "class_transitions": match_rate("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        "digit_transitions": match_rate("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        "vowel_transitions": match_rate(
            "(?i)[b-df-hj-np-tv-z](?=[aeiou])|[aeiou](?=[b-df-hj-np-tv-z])"
        ),
        "digits": match_rate("[0-9]"),
        "capitals": match_rate("[A-Z]"),
        "hex_digits": match_rate("[0-9a-fA-F]"),
        "separators": match_rate("[-_/.]"),
        "dictionary_coverage": _count_dictionary_characters(value, dictionary) / length,
        "issued_prefix": value.rlike(_KNOWN_SECRET_PREFIX),
        "placeholder": value.rlike(_PLACEHOLDER),
        "path_of_examples": path.rlike("(?i)test|example|sample|fixture|mock|docs?/"),
        "path_of_settings": path.rlike(
            r"(?i)\.env|conf|settings|secret|credential|\.(?:ya?ml|ini|properties|pem)$"
        ),
        "path_of_checksums": path.rlike(r"(?i)lock|\.sum$|\.min\.|vendor/"),
        "after_secret_name": before.rlike(_SECRET_NAME),
        "after_harmless_name": before.rlike(_HARMLESS_NAME),
        "assigned": before.rlike(r"""[=:]\s*["']?$"""),
        "in_address": before.rlike(r"://[^\s/]+:$") & after.startswith("@"),
        "near_placeholder": concat(before, after).rlike(
            r"(?i)\b(?:for example|dummy|fake|placeholder|replace)\b"
        ),
    }
    return {name: feature.cast("double") for name, feature in features.items()}
