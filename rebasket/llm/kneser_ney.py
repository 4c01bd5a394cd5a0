"""Per-language character n-gram models with interpolated Kneser-Ney smoothing, fitted in Spark without pruning.

Texts are tokenised into lower-case words. Each letter and end-of-word marker is predicted from the preceding letters
of the same word, so each distinct word only needs to be counted and scored once.

Small models are broadcast as sorted hash arrays. Larger models stay in a table and are joined against the distinct
words of the texts. Both strategies produce the same cross-entropies.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    left,
    length,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    right,
    struct,
    substring,
    try_element_at,
    zip_with,
)

from rebasket.llm import text_arrays as arrays
from rebasket.llm.tables import (
    deduplicate_texts,
    select_most_frequent,
    text_digest,
    unique_column_name,
)
from rebasket.sources.scratch import Scratch, materialize

# The probability mass left after the lowest-order backoff is distributed uniformly over this many characters.
ALPHABET_SIZE = 1 << 16


class CharacterModel(NamedTuple):
    """Sorted n-gram and context hashes with their values. Each value array ends with the default for unseen keys."""

    grams: np.ndarray
    discounted: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray
    n_characters: int


def _pad_words(
    words: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pad words with spaces and return the code points, n-gram start offsets and n-gram count per word."""
    code_points, offsets = arrays.to_code_points(
        pc.binary_join_element_wise(" " * (order - 1), words, " ", "")
    )
    n_grams = np.diff(offsets) - order + 1
    return code_points, arrays.concat_ranges(offsets[:-1], n_grams), n_grams


def _explode_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Explode the word in ``text`` into one row per n-gram, preserving the other columns."""
    for batch in arrays.split_batches(batches, 1 << 18):
        code_points, starts, n_grams = _pad_words(batch["text"], order)
        grams = (
            code_points[starts[:, None] + np.arange(order)].view(f"U{order}").ravel()
        )
        rows = batch.drop_columns("text").take(
            np.repeat(np.arange(len(batch)), n_grams)
        )
        yield from pa.table(
            {
                name: grams if name == "text" else rows[name]
                for name in batch.schema.names
            }
        ).to_batches()


def _count_ngrams(labelled: DataFrame, order: int) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            words = arrays.tokenize_words(batch["text"])
            langs = batch["lang"].dictionary_encode()
            keys = (
                langs.indices.to_numpy().astype(np.int64)[words.owners()] << 32
                | words.codes
            )
            keys, counts = np.unique(keys, return_counts=True)
            lang = langs.dictionary.take(keys >> 32)
            word = words.vocabulary.take(keys & 0xFFFFFFFF)
            yield pa.record_batch({"lang": lang, "text": word, "count": counts})

    counts = labelled.select("lang", "text")
    for step in (count_words, partial(_explode_ngrams, order)):
        counts = counts.mapInArrow(step, "lang string, text string, count long")
        counts = counts.groupBy("lang", "text").agg(F.sum("count").alias("count"))
    return counts.withColumnRenamed("text", "gram")


def _add_lower_order_ngrams(top_order_counts: DataFrame, order: int) -> DataFrame:
    """Add lower-order n-grams. ``weight`` is the raw count at the top order and the continuation count below it."""
    levels = [top_order_counts.withColumn("weight", col("count"))]
    for _ in range(order - 1):
        by_suffix = levels[-1].groupBy(
            "lang", substring("gram", 2, order).alias("gram")
        )
        levels.append(
            by_suffix.agg(F.sum("count").alias("count"), count("*").alias("weight"))
        )
    grams = reduce(DataFrame.unionByName, levels).withColumn("order", length("gram"))
    return grams.withColumn("context", substring("gram", 1, col("order") - 1))


def _apply_discounts(grams: DataFrame) -> DataFrame:
    """Compute discounted probabilities, estimating each order's discount from its n-grams of weight 1 and 2."""
    n1, n2 = (count_if(col("weight") == weight) + 1 for weight in (1, 2))
    discounts = grams.groupBy("lang", "order").agg(
        (n1 / (n1 + 2 * n2)).alias("discount")
    )
    totals = grams.groupBy("lang", "order", "context").agg(
        F.sum("weight").alias("total")
    )
    joined = grams.join(
        totals.join(discounts, ["lang", "order"]), ["lang", "order", "context"]
    )
    return joined.selectExpr(
        "lang", "order", "gram", "(weight - discount) / total AS discounted"
    )


def _to_character_model(grams: pa.Table) -> CharacterModel:
    """Build an in-memory model. A context's backoff weight is 1 minus the sum of its discounted probabilities."""
    grams = grams.sort_by([("order", "ascending"), ("gram", "ascending")])
    hashes, context_hashes = [], []
    for order in pc.unique(grams["order"]).to_pylist():
        code_points, offsets = arrays.to_code_points(
            grams["gram"].filter(pc.equal(grams["order"], order)).combine_chunks()
        )
        hashes.append(arrays.window_hashes(code_points, order)[offsets[:-1]])
        context_hashes.append(
            arrays.window_hashes(code_points, order - 1)[offsets[:-1]]
        )
    hashes = np.concatenate(hashes)
    discounted = grams["discounted"].to_numpy()
    contexts, context_idx = np.unique(
        np.concatenate(context_hashes), return_inverse=True
    )
    sort_idx = np.argsort(hashes)
    backoff = 1 - np.bincount(context_idx, discounted)
    discounted = np.append(discounted[sort_idx], 0)
    n_characters = len(context_hashes[0])
    return CharacterModel(
        hashes[sort_idx], discounted, contexts, np.append(backoff, 1), n_characters
    )


def ngram_probabilities(models: list[CharacterModel], grams: np.ndarray) -> np.ndarray:
    """Return P(last character | preceding characters) for each model and each row of code points."""
    order = grams.shape[1]
    result = np.full((len(models), len(grams)), 1 / ALPHABET_SIZE)

    def unique_hashes(start: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(
            arrays.window_hashes(grams.ravel(), width)[start::order][: len(grams)],
            return_inverse=True,
        )

    for n in range(1, order + 1):
        (suffixes, suffix_idx), (contexts, context_idx) = unique_hashes(
            order - n, n
        ), unique_hashes(order - n, n - 1)
        for model, probs in zip(models, result):
            probs *= model.backoff[arrays.find(model.contexts, contexts)][context_idx]
            probs += model.discounted[arrays.find(model.grams, suffixes)][suffix_idx]
    return result


def cross_entropies(
    models: list[CharacterModel], order: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return bits per character for each text and model, and the number of predicted characters per text."""
    words = arrays.tokenize_words(texts)
    code_points, starts, n_grams = _pad_words(words.vocabulary, order)
    encoded = pa.array(
        arrays.window_hashes(code_points, order)[starts]
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_starts = np.empty(len(encoded.dictionary), np.int64)
    unique_starts[codes] = starts
    gram_bits = -np.log2(
        ngram_probabilities(
            models, code_points[unique_starts[:, None] + np.arange(order)]
        )
    )

    word_idx = np.repeat(np.arange(len(n_grams)), n_grams)
    text_idx = words.owners()
    n_symbols = np.bincount(text_idx, n_grams[words.codes], len(texts))
    bits = [
        np.bincount(
            text_idx, np.bincount(word_idx, row[codes])[words.codes], len(texts)
        )
        for row in gram_bits
    ]
    return (
        np.reshape(bits, (len(models), len(texts))).T
        / np.maximum(n_symbols, 1)[:, None],
        n_symbols,
    )


def _count_words_per_text(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        words = arrays.tokenize_words(batch["text"])
        keys, counts = np.unique(words.owners() << 32 | words.codes, return_counts=True)
        text_id = batch["text_id"].take(keys >> 32)
        word = words.vocabulary.take(keys & 0xFFFFFFFF)
        yield pa.record_batch({"text_id": text_id, "word": word, "count": counts})


def _compute_ngram_costs(
    query_grams: DataFrame, table: DataFrame, langs: list[str], order: int
) -> DataFrame:
    """Compute each query n-gram's cost in ``bits`` per language, using a join-based form of ``ngram_probabilities``."""

    def collect_by_lang(df: DataFrame, key: str, value: str) -> DataFrame:
        return df.groupBy(key).agg(
            map_from_entries(collect_list(struct("lang", value))).alias(value)
        )

    def interpolate(lang: Column, lower_order_prob: Column) -> Column:
        backoff = try_element_at("backoff", lang)
        discounted = try_element_at("discounted", lang)
        return lower_order_prob * coalesce(backoff, lit(1.0)) + coalesce(
            discounted, lit(0.0)
        )

    context = left("gram", length("gram") - 1).alias("context")
    backoffs = table.groupBy("lang", context).agg(
        (1 - F.sum("discounted")).alias("backoff")
    )
    probs = None
    for n in range(1, order + 1):
        grams = query_grams.select(right("gram", lit(n)).alias("gram")).distinct()
        grams = grams.select(
            "gram", context, substring("gram", 2, order).alias("ending")
        )
        if probs is None:
            grams = grams.withColumn(
                "lower", array_repeat(lit(1 / ALPHABET_SIZE), len(langs))
            )
        else:
            grams = grams.join(probs.toDF("ending", "lower"), "ending")
        discounted_probs = collect_by_lang(
            table.filter(col("order") == n), "gram", "discounted"
        )
        backoff_weights = collect_by_lang(
            backoffs.filter(length("context") == n - 1), "context", "backoff"
        )
        grams = grams.join(discounted_probs, "gram", "left").join(
            backoff_weights, "context", "left"
        )
        probs = grams.select(
            "gram", zip_with(lit(langs), "lower", interpolate).alias("chance")
        )
    return probs.selectExpr(
        "gram", "transform(chance, p -> -log2(p)) AS bits", "1 AS n_symbols"
    )


def _sum_costs(costs: DataFrame, key: str, n_langs: int) -> DataFrame:
    bits = array(
        *(F.sum(col("bits")[lang_idx] * col("count")) for lang_idx in range(n_langs))
    )
    return costs.groupBy(key).agg(
        bits.alias("bits"), F.sum(col("n_symbols") * col("count")).alias("n_symbols")
    )


def _entropies_from_broadcast(
    models: Broadcast, order: int, inputs: pa.StructArray
) -> tuple[np.ndarray, np.ndarray]:
    return cross_entropies(
        [CharacterModel(*model) for model in models.value], order, inputs.field("text")
    )


def _entropies_from_join(inputs: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    bits = inputs.field("bits").flatten().to_numpy()
    n_symbols = inputs.field("n_symbols").to_numpy()
    return bits.reshape(len(inputs), -1) / np.maximum(n_symbols, 1)[:, None], n_symbols


class ScoringPlan(NamedTuple):
    """The ``rows`` to score. Tasks call ``measure`` on the ``inputs`` struct to get its text's ``cross_entropies``."""

    rows: DataFrame
    inputs: Column
    measure: Callable[[pa.StructArray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class CharacterModels:
    """Models for the sorted ``langs``, held ``in_memory`` up to ``max_grams`` total n-grams, else in ``table``."""

    order: int
    max_grams: int
    langs: list[str]
    n_characters: list[int]
    in_memory: dict[str, CharacterModel]
    table: DataFrame | None

    def _text_costs(self, docs: DataFrame) -> DataFrame:
        """Return total ``bits`` per language and ``n_symbols`` by text ``digest``, omitting texts with no words."""
        n_langs = len(self.langs)
        with Scratch(docs.sparkSession) as scratch:
            texts = scratch.store(
                deduplicate_texts(docs.select("text", lit(0).alias("doc_id")))
            )
            word_counts = texts.select("text_id", "text").mapInArrow(
                _count_words_per_text, "text_id long, word string, count long"
            )
            word_counts = scratch.store(word_counts)
            words = word_counts.groupBy("word").count()
            words = scratch.store(
                words.withColumn("word_id", monotonically_increasing_id())
            )
            grams = words.selectExpr("word_id", "word AS text")
            grams = grams.mapInArrow(
                partial(_explode_ngrams, self.order), "word_id long, text string"
            )
            grams = scratch.store(
                grams.selectExpr("word_id", "text AS gram", "1 AS count")
            )
            query_grams = scratch.store(grams.select("gram").distinct())
            costs = scratch.store(
                _compute_ngram_costs(query_grams, self.table, self.langs, self.order)
            )
            costs = scratch.store(
                _sum_costs(grams.join(costs, "gram"), "word_id", n_langs).join(
                    words, "word_id"
                )
            )

            # Broadcast the costs of the most frequent words, which would otherwise skew the shuffle join.
            columns = "word", "bits", "n_symbols"
            frequent = scratch.store(
                select_most_frequent(costs, self.max_grams // (n_langs + 8)).select(
                    *columns
                )
            )
            rare = word_counts.join(broadcast(frequent), "word", "left_anti").join(
                costs.select(*columns), "word"
            )
            totals = _sum_costs(
                word_counts.join(broadcast(frequent), "word").unionByName(rare),
                "text_id",
                n_langs,
            )
            return materialize(
                totals.join(texts, "text_id").select("digest", "bits", "n_symbols")
            )

    def scoring(self, docs: DataFrame) -> ScoringPlan:
        """Build a plan to score ``text`` with the unpruned models, preserving all rows and columns of ``docs``."""
        if self.table is None:
            models = docs.sparkSession.sparkContext.broadcast(
                [tuple(model) for model in self.in_memory.values()]
            )
            return ScoringPlan(
                docs,
                struct("text"),
                partial(_entropies_from_broadcast, models, self.order),
            )
        cost_name = unique_column_name(docs, "cost")
        costs = self._text_costs(docs).select(struct("*").alias(cost_name))
        cost = col(cost_name)
        bits = coalesce(cost["bits"], array_repeat(lit(0.0), len(self.langs)))
        inputs = struct(
            "text",
            bits.alias("bits"),
            coalesce(cost["n_symbols"], lit(0)).alias("n_symbols"),
        )
        return ScoringPlan(
            docs.join(costs, text_digest() == cost["digest"], "left"),
            inputs,
            _entropies_from_join,
        )


def fit_character_models(
    labelled: DataFrame, order: int, max_grams: int
) -> CharacterModels:
    """Fit one model per ``lang`` on all n-grams in ``text``. ``max_grams`` only limits the broadcast size."""
    with Scratch(labelled.sparkSession) as scratch:
        grams = scratch.store(
            _add_lower_order_ngrams(
                scratch.store(_count_ngrams(labelled, order)), order
            )
        )
        sizes = sorted(
            grams.groupBy("lang").agg(count_if(col("order") == 1), count("*")).collect()
        )
        langs, n_characters, n_grams = (
            [row[column] for row in sizes] for column in range(3)
        )
        if sum(n_grams) > max_grams:
            return CharacterModels(
                order,
                max_grams,
                langs,
                n_characters,
                {},
                materialize(_apply_discounts(grams)),
            )
        table = _apply_discounts(grams).toArrow()
    in_memory = {
        lang: _to_character_model(table.filter(pc.equal(table["lang"], lang)))
        for lang in langs
    }
    return CharacterModels(order, max_grams, langs, n_characters, in_memory, None)
