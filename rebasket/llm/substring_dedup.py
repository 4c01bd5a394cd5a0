"""Exact substring deduplication: remove every long passage that occurs more than once, at any position.

Repeats are found with prefix-partitioned suffix trees (``suffix_trees``). Two lossless steps keep the trees small:
identical texts are deduplicated first, and a suffix is pruned if its first window contains an n-gram that occurs
nowhere else, since it could then only be a leaf near the root.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    octet_length,
    sort_array,
    when,
)

from rebasket.llm import text_arrays as arrays
from rebasket.llm.suffix_trees import find_repeat_boundaries
from rebasket.llm.tables import deduplicate_texts, text_digest
from rebasket.sources.scratch import Scratch, materialize

_MIN_WAVE_BYTES = 256 << 20
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def _find_minimizer_runs(texts: DataFrame, min_words: int) -> DataFrame:
    """Find runs of windows, ``first`` to ``last``, whose minimum n-gram hash (``bucket``) is at the same positions.

    Identical windows share a bucket but never a run, so a run that is alone in its bucket contains no repeat.
    """
    n_ngrams = max(min_words * 3 // 7, 1)

    def winnow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            words = arrays.words(batch["text"])
            windows = arrays.concat_ranges(
                words.bounds[:-1], np.maximum(np.diff(words.bounds) - min_words + 1, 0)
            )
            if not len(windows):
                continue
            ngram_hashes = arrays.window_hashes(
                words.hashes(), min_words - n_ngrams + 1
            )
            minimizers = ngram_hashes[n_ngrams - 1 :].copy()
            for shift in range(n_ngrams - 1):
                np.minimum(
                    minimizers,
                    ngram_hashes[shift : shift + len(minimizers)],
                    out=minimizers,
                )
            is_run_start = ngram_hashes[n_ngrams - 1 :] == minimizers
            is_run_start[1:] |= ngram_hashes[: len(minimizers) - 1] == minimizers[:-1]
            is_run_start[words.bounds[words.bounds < len(is_run_start)]] = True

            run_starts = np.flatnonzero(is_run_start[windows])
            first = windows[run_starts]
            last = windows[np.append(run_starts[1:], len(windows)) - 1]
            row_idx = np.searchsorted(words.bounds, first, "right") - 1
            yield pa.record_batch(
                {
                    "bucket": minimizers[first].view(np.int64),
                    "text_id": batch["text_id"].take(row_idx),
                    "first": (first - words.bounds[row_idx]).astype(np.int32),
                    "last": (last - words.bounds[row_idx]).astype(np.int32),
                }
            )

    return texts.select("text_id", "text").mapInArrow(
        winnow, "bucket long, text_id long, first int, last int"
    )


def _merge_intervals(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open intervals. Both arrays must be sorted in ascending order."""
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return list(
        zip(
            [*starts[:1].tolist(), *starts[gaps + 1].tolist()],
            [*ends[gaps].tolist(), *ends[-1:].tolist()],
        )
    )


def _iter_text_windows(
    batch: pa.RecordBatch,
) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """Iterate over the texts in a batch, giving the words of each with its ``firsts`` and ``lasts``."""
    texts = batch["text"].cast(pa.large_binary()).fill_null(b"").to_numpy(False)
    return zip(
        map(bytes.split, texts),
        batch["firsts"].to_numpy(False),
        batch["lasts"].to_numpy(False),
    )


def _find_candidate_passages(
    texts: DataFrame, min_words: int, scratch: Scratch
) -> DataFrame:
    """Find the maximal passages of each text in which every window may be a repeat."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            passages = [
                (
                    text_id,
                    start,
                    end - start + min_words - 1,
                    b" ".join(words[start : end + min_words - 1]),
                )
                for text_id, (words, firsts, lasts) in zip(
                    batch["text_id"].to_pylist(), _iter_text_windows(batch)
                )
                for start, end in _merge_intervals(firsts, lasts + 1)
            ]
            yield pa.record_batch(
                dict(
                    zip(
                        ("text_id", "position", "n_words", "text"),
                        map(pa.array, zip(*passages)),
                    )
                )
            )

    minimizer_runs = scratch.store(_find_minimizer_runs(texts, min_words))
    shared_buckets = scratch.store(
        minimizer_runs.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    runs = minimizer_runs.join(shared_buckets, "bucket", "left_semi").groupBy("text_id")
    runs = scratch.store(
        runs.agg(
            *(
                sort_array(collect_list(name)).alias(f"{name}s")
                for name in ("first", "last")
            )
        )
    )
    candidates = texts.select("text_id", "text").join(runs, "text_id")
    return candidates.mapInArrow(
        extract_passages, "text_id long, position long, n_words long, text binary"
    )


def _find_maximal_repeats(
    docs: DataFrame, min_words: int, group_leaves: int, wave_bytes: int | None
) -> DataFrame:
    """Return, per text ``digest``, its number of ``copies`` and the first and last windows of its maximal repeats."""
    with Scratch(docs.sparkSession) as scratch:
        texts = scratch.store(
            deduplicate_texts(docs).withColumn("n_bytes", octet_length("text"))
        )
        passages = scratch.store(_find_candidate_passages(texts, min_words, scratch))
        wave_bytes = wave_bytes or max(
            texts.agg(F.sum("n_bytes")).first()[0] or 0, _MIN_WAVE_BYTES
        )
        boundaries = find_repeat_boundaries(
            passages, min_words, group_leaves, wave_bytes, scratch
        )
        repeats = boundaries.groupBy("text_id").agg(
            sort_array(collect_list(when(col("opens"), col("position")))).alias(
                "firsts"
            ),
            sort_array(collect_list(when(~col("opens"), col("position")))).alias(
                "lasts"
            ),
        )
        text_repeats = texts.select("text_id", "digest", "copies").join(
            repeats, "text_id", "left"
        )
        return materialize(
            text_repeats.filter("copies > 1 OR firsts IS NOT NULL").drop("text_id")
        )


def remove_duplicate_substrings(
    docs: DataFrame,
    min_words: int = 50,
    group_leaves: int = 50_000,
    wave_bytes: int | None = None,
) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` consecutive words that also occurs elsewhere.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including those within a
    single document. Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the half-open word ranges
    ``removed``, and the remaining ``text`` joined by single spaces. A task builds subtrees of about ``group_leaves``
    suffixes at a time, and each wave of subtrees shuffles ``wave_bytes``, which defaults to the corpus size.

    A null text has no words, and a text of fewer than ``min_words`` words keeps them all. Duplicate rows count as
    repeats of each other. Ids may be null or non-unique. Other columns are ignored, and empty input gives an empty
    result.
    """

    def remove_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            n_words, removed_spans, cleaned_texts = [], [], []
            for is_duplicate, (words, firsts, lasts) in zip(
                batch["copied"].to_pylist(), _iter_text_windows(batch)
            ):
                spans = (
                    [(0, len(words))]
                    if is_duplicate and len(words) >= min_words
                    else _merge_intervals(firsts, lasts + min_words)
                )
                bounds = [0, *(bound for span in spans for bound in span), len(words)]
                segments = (
                    words[start:end]
                    for start, end in zip(bounds[::2], bounds[1::2])
                    if start < end
                )
                n_words.append(len(words))
                removed_spans.append(spans)
                cleaned_texts.append(b" ".join(map(b" ".join, segments)))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": n_words,
                    "n_removed": [
                        sum(end - start for start, end in spans)
                        for spans in removed_spans
                    ],
                    "removed": pa.array(removed_spans, _SPANS_TYPE),
                    "text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
                }
            )

    hashed_docs = docs.select(
        col("doc_id").cast("long"), "text", text_digest().alias("digest")
    )
    annotated = hashed_docs.join(
        _find_maximal_repeats(docs, min_words, group_leaves, wave_bytes),
        "digest",
        "left",
    ).select(
        "doc_id",
        "text",
        (col("copies") > 1).alias("copied"),
        *(coalesce(name, array()).alias(name) for name in ("firsts", "lasts")),
    )
    return annotated.mapInArrow(
        remove_repeats,
        "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string",
    )
