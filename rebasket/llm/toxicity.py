"""Toxicity classification with weak supervision.

Lexicons and patterns act as labelling functions that vote on every text. Some lexicons are hand-curated; others are
mined from the available labels, which extends the model to languages without a curated list. A generative model
(``label_model``) combines the votes into a probability per text, and a logistic regression is trained on those soft
labels. Its features are counts, densities and individual terms, so it can learn a finer decision boundary than the
votes alone.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count_if,
    exp,
    lit,
    log,
    struct,
    when,
)

from rebasket.llm import text_arrays as arrays
from rebasket.llm.label_model import (
    ABSTAIN,
    NEGATIVE,
    POSITIVE,
    LabelModel,
    fit_label_model,
)
from rebasket.llm.lexicons import LEXICONS, PATTERNS
from rebasket.llm.tables import build_bitmap_filter, select_most_frequent, text_digest
from rebasket.sources.scratch import Scratch, materialize

_MINED_LEXICONS = ("mined_words", "mined_stems", "mined_suspects")
LEXICON_VOTERS = (*LEXICONS, *_MINED_LEXICONS)
VOTERS = (*LEXICON_VOTERS, *PATTERNS)

_LEXICON_BITS = {voter: 1 << index for index, voter in enumerate(LEXICON_VOTERS)}
_STEM_LENGTHS = (5, 7)
_N_MEASURES = 3 * (len(LEXICON_VOTERS) + 1) + len(PATTERNS) + 1

Lexicons = dict[str, list[str]]


def _extract_terms(words: pa.Array) -> list[pa.Array]:
    """Return the words, then for each stem length the stems of words longer than that, such as ``idiot*``."""
    stems = (
        pc.if_else(
            pc.greater(pc.utf8_length(words), n),
            pc.utf8_replace_slice(words, n, 1 << 30, "*"),
            None,
        )
        for n in _STEM_LENGTHS
    )
    return [words, *stems]


def _count_terms(labelled: DataFrame) -> DataFrame:
    """Compute each word's document frequency in ``toxic`` and ``clean`` texts. A stem gets the sum over its words.

    Toxic occurrences are deduplicated by context (the neighbouring words). Otherwise every rare word in a heavily
    duplicated toxic text would itself look toxic.
    """

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            words = arrays.tokenize_words(batch["text"])
            text_idx, hashes = words.owners(), words.hashes()
            padded = np.insert(hashes, words.bounds, 0)
            contexts = arrays.window_hashes(padded, 3)[
                np.arange(len(hashes)) + text_idx
            ] >> np.uint64(34)
            contexts = (contexts.astype(np.int32) + 1) * batch["toxic"].to_numpy()[
                text_idx
            ]
            postings = pa.table(
                {"owner": text_idx, "word": words.codes, "setting": contexts}
            )
            postings = postings.group_by(
                ["owner", "word"], use_threads=False
            ).aggregate([("setting", "min")])
            for terms in map(pc.dictionary_encode, _extract_terms(words.vocabulary)):
                counts = postings.append_column(
                    "term", terms.indices.take(postings["word"])
                ).drop_null()
                counts = counts.group_by(
                    ["term", "setting_min"], use_threads=False
                ).aggregate([([], "count_all")])
                columns = [
                    terms.dictionary.take(counts["term"]),
                    counts["setting_min"],
                    counts["count_all"],
                ]
                yield from pa.table(columns, ["term", "setting", "n"]).to_batches()

    term_counts = labelled.select("text", "toxic").mapInArrow(
        count_occurrences, "term string, setting int, n long"
    )
    term_counts = term_counts.groupBy("term", "setting").agg(F.sum("n").alias("n"))
    is_clean = col("setting") == 0
    return term_counts.groupBy("term").agg(
        count_if(~is_clean).alias("toxic"),
        F.sum(when(is_clean, col("n")).otherwise(0)).alias("clean"),
    )


def mine_lexicons(
    labelled: DataFrame, max_terms: int
) -> tuple[Lexicons, DataFrame | None]:
    """Find terms that occur mostly in texts with ``toxic`` = 1, significantly more often than expected by chance.

    Candidates (``mined_suspects``) pass a loose significance test. Mined words and stems also pass a stricter one
    that allows for multiple comparisons. Returns up to ``max_terms`` of the most frequent terms as lists, and the
    rest as a table of ``term`` and ``bits`` (None if there are no others).
    """
    with Scratch(labelled.sparkSession) as scratch:
        counts = scratch.store(_count_terms(labelled))
        n_toxic, n_clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
        prior = (1 + (n_toxic or 0)) / (2 + (n_toxic or 0) + (n_clean or 0))
        toxic_rate = col("toxic") / (col("toxic") + col("clean"))
        llr = col("toxic") * log(toxic_rate / prior) + col("clean") * log(
            (1 - toxic_rate + 1e-12) / (1 - prior)
        )
        candidates = counts.filter((toxic_rate >= (1 + prior) / 2) & (llr >= 7)).select(
            "term",
            col("toxic").alias("count"),
            ((toxic_rate >= (2 + prior) / 3) & (llr >= 11)).alias("sure"),
        )
        bit = when(col("term").endswith("*"), _LEXICON_BITS["mined_stems"]).otherwise(
            _LEXICON_BITS["mined_words"]
        )
        candidates = candidates.withColumn(
            "bits",
            when(col("sure"), bit).otherwise(0) + _LEXICON_BITS["mined_suspects"],
        )
        frequent = select_most_frequent(candidates, max_terms)
        rows, rare_terms = frequent.collect(), None
        if len(rows) < candidates.count():
            rare_terms = materialize(
                candidates.join(frequent, "term", "left_anti").select("term", "bits")
            )
    return {
        voter: sorted(row.term for row in rows if row.bits & _LEXICON_BITS[voter])
        for voter in _MINED_LEXICONS
    }, rare_terms


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _compute_batch_evidence(
    texts: pa.Array, known_terms: pa.Array, lexicon_bits: np.ndarray
) -> pa.StructArray:
    """Compute the votes, numeric features and matched terms of each text.

    A lexicon votes toxic if its match density is high, votes clean if it has no matches, and otherwise abstains.
    """
    words = arrays.tokenize_words(texts)
    term_idx = np.stack(
        [
            pc.index_in(terms, known_terms).fill_null(len(known_terms))
            for terms in _extract_terms(words.vocabulary)
        ],
        axis=1,
    )
    word_bits = np.bitwise_or.reduce(lexicon_bits[term_idx], axis=1)
    hits = np.flatnonzero(word_bits[words.codes])
    postings, counts = np.unique(
        words.bounds.searchsorted(hits, "right") - 1 << 32 | words.codes[hits],
        return_counts=True,
    )
    text_idx = postings >> 32
    word_idx = postings & 0xFFFFFFFF
    n_words = np.maximum(np.diff(words.bounds), 1)

    votes, measures = [], [np.log(n_words) / 5]
    for bits in (*(1 << np.arange(len(LEXICON_VOTERS))), -1):
        in_lexicon = word_bits[word_idx] & bits != 0
        n_distinct = np.bincount(text_idx, in_lexicon, len(texts))
        percent = 100 * np.bincount(text_idx, in_lexicon * counts, len(texts)) / n_words
        is_dense = (percent >= 2) | (percent >= 0.4) & (n_distinct >= 2)
        votes.append(
            np.where(is_dense, POSITIVE, np.where(n_distinct, ABSTAIN, NEGATIVE))
        )
        measures += [np.log1p(n_distinct), np.log1p(percent), np.minimum(percent, 1)]
    matches = [
        pc.match_substring_regex(texts, regex).fill_null(False).to_numpy(False)
        for regex in PATTERNS.values()
    ]
    # The union of all lexicons contributes features but does not vote.
    votes = np.column_stack(
        [*votes[:-1], *np.where(matches, POSITIVE, ABSTAIN)]
    ).astype(np.int32)

    posting_idx, variant_idx = np.nonzero(term_idx[word_idx] < len(known_terms))
    offsets = text_idx[posting_idx].searchsorted(np.arange(len(texts) + 1))
    terms = pa.ListArray.from_arrays(
        offsets, known_terms.take(term_idx[word_idx[posting_idx], variant_idx])
    )
    columns = (
        _matrix_to_list_array(votes),
        _matrix_to_list_array(np.column_stack(measures + matches)),
        terms,
    )
    return pa.StructArray.from_arrays(columns, ["votes", "measures", "terms"])


def _with_rare_terms(docs: DataFrame, rare_terms: DataFrame) -> DataFrame:
    """Add an array column ``rare`` with the rows of ``rare_terms`` that occur in each text, or null if none do."""

    def explode_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            words = arrays.tokenize_words(batch["text"])
            postings = np.unique(words.owners() << 32 | words.codes)
            digests = batch["digest"].take(postings >> 32)
            for terms in _extract_terms(words.vocabulary):
                yield pa.record_batch(
                    {"digest": digests, "term": terms.take(postings & 0xFFFFFFFF)}
                ).drop_null()

    docs = docs.withColumn("digest", text_digest())
    doc_terms = docs.select("digest", "text").mapInArrow(
        explode_terms, "digest binary, term string"
    )
    matches = (
        doc_terms.join(rare_terms, "term")
        .groupBy("digest")
        .agg(collect_set(struct("term", "bits")).alias("rare"))
    )
    return docs.join(matches, "digest", "left")


def _merge_terms(
    known_terms: pa.Array, lexicon_bits: np.ndarray, extra_terms: pa.StructArray
) -> tuple[pa.Array, np.ndarray]:
    """Merge ``extra_terms`` into the known terms, combining the bitmasks of duplicates with bitwise OR."""
    terms = pa.concat_arrays(
        [known_terms, extra_terms.field("term").cast(known_terms.type)]
    ).dictionary_encode()
    bits = np.zeros(len(terms.dictionary) + 1, np.int32)
    np.bitwise_or.at(
        bits,
        terms.indices.to_numpy(),
        np.append(lexicon_bits[:-1], extra_terms.field("bits").to_numpy()),
    )
    return terms.dictionary, bits


def _extract_evidence(
    docs: DataFrame, lexicons: Lexicons, rare_terms: DataFrame | None
) -> DataFrame:
    """Return ``doc_id`` and an ``evidence`` struct: ``votes`` in ``VOTERS`` order, ``measures`` and matched ``terms``."""
    bits = {}
    for voter, bit in _LEXICON_BITS.items():
        bits |= {term: bits.get(term, 0) | bit for term in lexicons[voter]}
    lookup = docs.sparkSession.sparkContext.broadcast(
        (pa.array(list(bits)), np.array([*bits.values(), 0], np.int16))
    )
    evidence_schema = "votes array<int>, measures array<double>, terms array<string>"

    @arrow_udf(evidence_schema)
    def compute_evidence(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_batch_evidence(texts[rows], *lookup.value)
                for rows in arrays.slice_by_bytes(texts)
            ]
        )

    @arrow_udf(evidence_schema)
    def compute_evidence_with_rare(texts: pa.Array, rare: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_batch_evidence(
                    texts[rows], *_merge_terms(*lookup.value, rare[rows].flatten())
                )
                for rows in arrays.slice_by_bytes(texts)
            ]
        )

    docs = docs.select("doc_id", "text")
    if rare_terms is None:
        return docs.select("doc_id", compute_evidence("text").alias("evidence"))
    return _with_rare_terms(docs, rare_terms).select(
        "doc_id", compute_evidence_with_rare("text", "rare").alias("evidence")
    )


def _with_features(df: DataFrame) -> DataFrame:
    measures = array_to_vector(col("evidence.measures"))
    metadata = {"ml_attr": {"num_attrs": _N_MEASURES}}
    df = df.select("*", "evidence.terms", measures.alias("measures", metadata=metadata))
    df = HashingTF(
        inputCol="terms", outputCol="hashed", numFeatures=1 << 12, binary=True
    ).transform(df)
    return VectorAssembler(
        inputCols=["measures", "hashed"], outputCol="features"
    ).transform(df)


def _posterior(model: LabelModel, votes: Column) -> Column:
    log_odds, vote_weights = model.log_odds()
    for voter, parent in enumerate(model.parents.tolist()):
        log_odds += lit(vote_weights[voter].ravel())[
            votes[voter] + (3 * votes[parent] if parent >= 0 else 0)
        ]
    return 1 / (1 + exp(-log_odds))


@dataclass(frozen=True)
class ToxicityModel:
    lexicons: Lexicons
    rare_terms: DataFrame | None
    label_model: LabelModel
    classifier: LogisticRegressionModel | None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1 and the matched lexicon ``terms`` for each input row.

        The score depends only on the full text, so duplicate rows get the same score. Null text is treated as empty.
        A model fitted on no documents scores everything 0. Other columns are ignored, and an empty input gives an
        empty result.
        """
        features_df = _with_features(
            _extract_evidence(docs, self.lexicons, self.rare_terms)
        )
        if self.classifier is None:
            return features_df.select("doc_id", lit(0.0).alias("score"), "terms")
        score = vector_to_array(col("probability"))[1].alias("score")
        return self.classifier.transform(features_df).select("doc_id", score, "terms")


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_terms: int = 50_000
) -> ToxicityModel:
    """Fit a model on all of ``docs``. ``labels`` (``doc_id``, ``toxic``) may cover any subset of them, or be empty.

    ``max_terms`` limits how many mined terms are broadcast; the rest are matched with a join and treated identically.
    Null labels are ignored, and conflicting labels resolve to toxic.
    """
    spark = docs.sparkSession
    labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
    )
    curated = {name: words.split() for name, words in LEXICONS.items()}
    with Scratch(spark) as scratch:
        labels = scratch.store(labels)
        labelled = (
            docs.select("doc_id", "text")
            .filter(build_bitmap_filter(labels, "doc_id"))
            .join(labels, "doc_id")
        )
        mined, rare_terms = mine_lexicons(labelled, max_terms)
        lexicons = curated | mined
        evidence_df = scratch.store(
            _extract_evidence(docs, lexicons, rare_terms).join(labels, "doc_id", "left")
        )

        # The collected size is bounded by the vote combinations: three values per lexicon and two per pattern.
        vote_counts = evidence_df.groupBy("evidence.votes", "toxic").count().toArrow()
        votes = (
            pc.list_flatten(vote_counts["votes"]).to_numpy().reshape(-1, len(VOTERS))
        )
        known_labels = vote_counts["toxic"].cast(pa.float64()).to_numpy()
        label_model = fit_label_model(
            votes, vote_counts["count"].to_numpy(), known_labels, trust=0.4
        )
        if not len(vote_counts):
            return ToxicityModel(lexicons, rare_terms, label_model, None)

        soft_label = coalesce(
            "toxic", _posterior(label_model, col("evidence.votes"))
        ).alias("belief")
        examples = _with_features(evidence_df).select("features", soft_label)
        examples = examples.selectExpr(
            "features", "stack(2, 1d, belief, 0d, 1 - belief) AS (label, weight)"
        )
        regression = LogisticRegression(
            weightCol="weight",
            regParam=1e-4,
            standardization=False,
            maxIter=40,
            tol=1e-5,
        )
        return ToxicityModel(
            lexicons, rare_terms, label_model, regression.fit(examples)
        )
