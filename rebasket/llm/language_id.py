"""Language identification by lowest character-model cross-entropy, with a rejection threshold per language."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from rebasket.llm import text_arrays as arrays
from rebasket.llm.kneser_ney import ALPHABET_SIZE, CharacterModels, fit_character_models
from rebasket.llm.tables import expand_struct

UNDETERMINED = "und"

_BINS_PER_BIT = 32
_MAX_ENTROPY_BITS = 32
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models, cross-entropy rejection thresholds (``limits``) and sigmoid widths (``spreads``)."""

    models: CharacterModels
    limits: np.ndarray
    spreads: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its ``cross_entropy`` in bits per character, a ``score`` and ``rejected`` to each row.

        The score lies in [0, 1] and decreases as the margin over other languages narrows or the cross-entropy nears
        the rejection threshold. Rejected texts still report their closest language. Ties are broken by sort order.

        Null texts and texts without letters are labelled ``und``, score 0 and are rejected. If no language was fitted,
        all other texts are also ``und`` but are not rejected. Only ``text`` is read. All rows and other columns are
        preserved, and existing columns with an output name are overwritten. Empty input returns an empty result.
        """
        scored, inputs, compute_entropies = self.models.scoring(docs)
        langs = pa.array([*self.models.langs, UNDETERMINED])
        thresholds = np.append(self.limits, np.inf)
        spreads = np.append(self.spreads, 1)

        def predict(batch: pa.StructArray) -> pa.StructArray:
            texts, (bits, n_symbols) = batch.field("text"), compute_entropies(batch)
            has_letter = (
                pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(False)
            )
            is_scorable = has_letter & (len(langs) > 1)
            best_idx = np.where(
                is_scorable,
                np.c_[bits, np.full(len(texts), np.inf)].argmin(axis=1),
                len(langs) - 1,
            )
            min_bits = bits.min(axis=1, initial=1024)
            # Characters are strongly correlated, so scale the evidence by the square root of the character count.
            softmax_sum = np.exp2(
                (min_bits[:, None] - bits) * 2 * np.sqrt(n_symbols)[:, None]
            ).sum(axis=1)
            inlier_score = (
                1 + np.tanh((thresholds[best_idx] - min_bits) / spreads[best_idx])
            ) / 2
            return pa.StructArray.from_arrays(
                [
                    langs.take(best_idx),
                    is_scorable * inlier_score / np.maximum(softmax_sum, 1),
                    pa.array(min_bits, mask=~is_scorable),
                    ~has_letter | (min_bits > thresholds[best_idx]),
                ],
                ["lang_pred", "score", "cross_entropy", "rejected"],
            )

        @arrow_udf(_PREDICTION_SCHEMA)
        def identify_language(batch: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    predict(batch[rows])
                    for rows in arrays.slice_by_bytes(batch.field("text"))
                ]
            )

        # Mark the UDF as non-deterministic so that a filter on its output does not score every text twice.
        predictions = expand_struct(
            scored, identify_language.asNondeterministic()(inputs)
        )
        return predictions.drop(*scored.columns[len(docs.columns) :])


def _entropy_histograms(labelled: DataFrame, models: CharacterModels) -> pd.DataFrame:
    """Bin each model's cross-entropies for its ``own`` language and for the others, excluding misclassified texts."""
    scored, inputs, compute_entropies = models.scoring(labelled)
    langs = pa.array(models.langs)

    def bin_entropies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            bits, n_symbols = compute_entropies(batch.to_struct_array())
            labels = pc.index_in(batch["lang"], langs).fill_null(-1).to_numpy()
            matches_label = (bits.argmin(axis=1) == labels) & (n_symbols > 0)
            text_idx, model_idx = np.nonzero(
                np.broadcast_to(matches_label[:, None], bits.shape)
            )
            bins = np.ceil(
                np.minimum(bits[text_idx, model_idx], _MAX_ENTROPY_BITS) * _BINS_PER_BIT
            )
            yield pa.record_batch(
                {
                    "model": model_idx,
                    "own": labels[text_idx] == model_idx,
                    "bits": bins / _BINS_PER_BIT,
                }
            )

    scored = scored.select("lang", inputs.alias("inputs")).select("lang", "inputs.*")
    binned = scored.mapInArrow(bin_entropies, "model long, own boolean, bits double")
    return (
        binned.groupBy("model", "own", "bits")
        .count()
        .toArrow()
        .to_pandas()
        .sort_values("bits")
    )


def _quantile(histogram: pd.DataFrame, q: float) -> float:
    if histogram.empty:
        return np.log2(ALPHABET_SIZE)
    return histogram["bits"][
        histogram["count"].cumsum() >= q * histogram["count"].sum()
    ].iloc[0]


def fit_language_identifier(
    docs: DataFrame,
    order: int = 4,
    max_grams: int = 2_000_000,
    false_rejection_rate: float = 0.001,
) -> LanguageIdentifier:
    """Fit a language identifier on the ``text`` and ``lang`` of all rows with a known language.

    N-grams are never pruned. Models with more than ``max_grams`` in total are joined instead of broadcast, which is
    slower but gives the same result. Rejection thresholds are calibrated using the other languages as a proxy for
    unknown ones. Each threshold starts at the lower of the 10th-percentile cross-entropy of other-language texts and
    the entropy of a uniform distribution over the model's alphabet. It is then raised until the fraction of
    same-language texts above it is at most ``false_rejection_rate``.
    """
    labelled = docs.where(col("lang") != UNDETERMINED).select("lang", "text")
    models = fit_character_models(labelled, order, max_grams)
    thresholds = np.full(len(models.langs), np.inf)
    spreads = np.ones(len(models.langs))
    uniform_entropy = np.log2(models.n_characters)
    if models.langs:
        for model_idx, histogram in _entropy_histograms(labelled, models).groupby(
            "model"
        ):
            same_lang = histogram[histogram["own"]]
            other_langs = histogram[~histogram["own"]]
            base_threshold = min(
                _quantile(other_langs, 0.1), uniform_entropy[model_idx]
            )
            thresholds[model_idx] = max(
                base_threshold, _quantile(same_lang, 1 - false_rejection_rate)
            )
            spreads[model_idx] = max(
                (thresholds[model_idx] - _quantile(same_lang, 0.5)) / 3,
                1 / _BINS_PER_BIT,
            )
    return LanguageIdentifier(models, thresholds, spreads)
