"""Near-duplicate detection by Jaccard similarity of word shingles, with prefix filters under several orderings.

If two sets meet the similarity threshold, their prefixes overlap under any global ordering of shingles. The join
uses three orderings. All put common shingles last, but sort the rest differently: longest first, by hash, and by
descending hash. Texts are joined on a prefix shingle of the first ordering, and are fetched and compared only if
their prefixes also overlap under the other two. No filter has false negatives. Shingles are stored as 64-bit
fingerprints.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    bit_count,
    col,
    isnull,
    least,
    posexplode,
    struct,
    when,
)

from rebasket.llm import text_arrays as arrays
from rebasket.llm.components import with_component
from rebasket.llm.linking import (
    every_link,
    link_buckets,
    filter_shared_buckets,
    with_endpoint_values,
)
from rebasket.llm.tables import (
    deduplicate_texts,
    build_bitmap_filter,
    select_most_frequent,
    select_documents,
    text_digest,
)
from rebasket.sources.scratch import Scratch, materialize

_PARITY_WORDS = 8
_COUNT_BATCH_SIZE = 4_000_000


class NearDuplicates(NamedTuple):
    """Result of ``find_near_duplicates``.

    ``members``: ``doc_id``, ``n_shingles``, ``component_id``, ``digest`` of the text and ``representative``.

    ``links``: ``doc_a``, ``doc_b``, ``n_shared`` and ``n_union`` for verified pairs of distinct texts. Each text is
    identified by its smallest document id, and its exact duplicates share its digest.
    """

    members: DataFrame
    links: DataFrame


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle fingerprints. The top five bits decrease with shingle length."""
    words = arrays.words(pc.ascii_lower(texts))
    hashes = words.hashes()
    byte_offsets = arrays.lengths_to_offsets(
        pc.binary_length(words.vocabulary).to_numpy()[words.codes]
    )
    length_rank = 31 - np.minimum(
        (byte_offsets[width:] - byte_offsets[:-width]) * 2 // width, 31
    )
    shingles = length_rank.astype(np.uint64) << np.uint64(59) | arrays.window_hashes(
        hashes, width
    ) >> np.uint64(5)
    sets = []
    for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
        if end - start >= width:
            text_shingles = np.sort(shingles[start : end - width + 1])
            sets.append(text_shingles[arrays.run_start_mask(text_shingles)])
        else:
            sets.append(arrays.window_hashes(hashes[start:end], max(end - start, 1)))
    return sets


def _find_common_shingles(
    texts: DataFrame, width: int, max_common: int, scratch: Scratch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted fingerprints that repeat most often within tasks, and their log2 frequencies (1 to 15)."""

    def count_repeated(sets: list[np.ndarray]) -> pa.RecordBatch:
        all_shingles = np.concatenate([np.empty(0, np.uint64), *sets])
        all_shingles.sort()
        shingles, n_repeats = np.unique(
            all_shingles[~arrays.run_start_mask(all_shingles)], return_counts=True
        )
        return pa.record_batch(
            {"shingle": shingles.view(np.int64), "count": n_repeats + 1}
        )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = []
        for batch in arrays.split_batches(batches):
            sets.append(np.concatenate(_shingle_sets(batch["text"], width)))
            if sum(map(len, sets)) > _COUNT_BATCH_SIZE:
                yield count_repeated(sets)
                sets = []
        yield count_repeated(sets)

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle long, count long"
    )
    counts = scratch.store(
        partial_counts.groupBy("shingle").agg(F.sum("count").alias("count"))
    )
    most_frequent = select_most_frequent(counts, max_common).toArrow()
    shingles = most_frequent["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], np.minimum(
        np.log2(most_frequent["count"].to_numpy()[order]), 15
    ).astype(np.uint8)


def _build_sketches(
    texts: DataFrame,
    width: int,
    threshold: Fraction,
    frequencies: tuple[np.ndarray, np.ndarray],
) -> DataFrame:
    """Compute each text's ``size``, ``prefix`` under the first ordering, ``other_prefixes`` and parity bitmap."""
    broadcast_freqs = texts.sparkSession.sparkContext.broadcast(frequencies)
    slot_mask = np.uint64((1 << 24) - 1)
    n_bits = 64 * _PARITY_WORDS

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_shingles = broadcast_freqs.value[0]
        common_freq_bits = np.append(broadcast_freqs.value[1], 0).astype(
            np.uint64
        ) << np.uint64(60)
        common_bitmap = np.zeros(1 << 24, bool)
        common_bitmap[common_shingles & slot_mask] = True
        for batch in arrays.split_batches(batches):
            sets = _shingle_sets(batch["text"], width)
            sizes = np.array([len(text_shingles) for text_shingles in sets])
            shingles = np.concatenate(sets)
            freq_bits = np.zeros(len(shingles), np.uint64)
            hits = np.flatnonzero(common_bitmap[shingles & slot_mask])
            freq_bits[hits] = common_freq_bits[
                arrays.find(common_shingles, shingles[hits])
            ]

            prefix_lengths = np.minimum(
                sizes,
                sizes + (sizes * -threshold.numerator) // threshold.denominator + 1,
            )
            set_offsets, prefix_offsets = arrays.lengths_to_offsets(
                sizes
            ), arrays.lengths_to_offsets(prefix_lengths)
            hashes, prefixes = arrays.splitmix64(shingles), []
            for ordering in (shingles, hashes, ~hashes):
                keys = freq_bits | ordering >> np.uint64(4)
                for start, end in zip(set_offsets.tolist(), set_offsets[1:].tolist()):
                    keys[start:end].sort()
                prefixes.append(
                    keys[arrays.concat_ranges(set_offsets[:-1], prefix_lengths)].view(
                        np.int64
                    )
                )
            other_prefixes = [
                pa.ListArray.from_arrays(prefix_offsets, prefix.astype(np.int32))
                for prefix in prefixes[1:]
            ]

            bit_indices = (
                np.repeat(np.arange(len(sets)) * n_bits, sizes)
                + shingles.view(np.int64) % n_bits
            )
            parity = np.packbits(
                np.bincount(bit_indices, minlength=len(sets) * n_bits) & 1
            ).view(np.int64)
            yield pa.record_batch(
                {
                    "node": batch["text_id"],
                    "size": sizes,
                    "prefix": pa.ListArray.from_arrays(prefix_offsets, prefixes[0]),
                    "other_prefixes": pa.StructArray.from_arrays(
                        other_prefixes, ["second", "third"]
                    ),
                    "parity": pa.ListArray.from_arrays(
                        np.arange(len(sets) + 1) * _PARITY_WORDS, parity
                    ),
                }
            )

    return texts.select("text_id", "text").mapInArrow(
        sketch_batches,
        "node long, size long, prefix array<long>, "
        "other_prefixes struct<second: array<int>, third: array<int>>, parity array<long>",
    )


def _build_prefix_index(
    docs: DataFrame, width: int, threshold: Fraction, max_common: int, scratch: Scratch
) -> list[DataFrame]:
    """Return the set sizes of all distinct texts, the postings of shared prefix shingles, and the candidate texts.

    The temporary copy of the corpus is released before any pairs are compared.
    """
    with Scratch(docs.sparkSession) as corpus_scratch:
        texts = corpus_scratch.store(deduplicate_texts(docs))
        sketches = corpus_scratch.store(
            _build_sketches(
                texts,
                width,
                threshold,
                _find_common_shingles(texts, width, max_common, corpus_scratch),
            )
        )
        texts = texts.withColumnRenamed("text_id", "node")

        postings = filter_shared_buckets(
            sketches.select("node", posexplode("prefix").alias("rank", "bucket")),
            corpus_scratch,
        )
        filter_fields = struct("size", col("rank").alias("position"), "parity").alias(
            "traits"
        )
        postings = scratch.store(
            postings.join(sketches, "node").select(
                "bucket", "node", "rank", filter_fields
            )
        )
        candidate_texts = (
            sketches.join(texts, "node")
            .filter(build_bitmap_filter(postings, "node"))
            .join(postings, "node", "left_semi")
        )
        set_sizes = texts.select("node", "digest", "first_id").join(
            sketches.select("node", "size"), "node"
        )
        return [
            scratch.store(set_sizes),
            postings,
            scratch.store(candidate_texts.select("node", "other_prefixes", "text")),
        ]


def _may_reach_threshold(threshold: Fraction, one: Column, other: Column) -> Column:
    """Check whether two sets can still meet the threshold, given the positions of their first shared shingle.

    Positional filter: the overlap cannot exceed the number of shingles remaining from those positions.
    Bitmap filter: each differing parity bit implies a shingle that is in only one of the sets.
    """
    total_size = one["size"] + other["size"]
    hamming_distance = sum(
        bit_count(one["parity"][i].bitwiseXOR(other["parity"][i]))
        for i in range(_PARITY_WORDS)
    )
    max_overlap = least(
        one["size"] - one["position"], other["size"] - other["position"]
    )
    required = total_size * threshold.numerator
    scale = threshold.numerator + threshold.denominator
    return (max_overlap * scale >= required) & (
        (total_size - hamming_distance) * scale >= 2 * required
    )


def _verify_pairs(
    candidate_texts: DataFrame, width: int, threshold: Fraction, pairs: DataFrame
) -> DataFrame:
    def filter_by_jaccard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.slice_by_bytes(batch["text_a"], batch["text_b"]):
                chunk = batch[row_slice]
                texts = pa.concat_arrays(
                    [chunk["text_a"], chunk["text_b"]]
                ).dictionary_encode()
                sets = _shingle_sets(texts.dictionary, width)
                set_pairs = [
                    (sets[a], sets[b])
                    for a, b in texts.indices.to_numpy().reshape(2, -1).T
                ]
                n_shared = np.array(
                    [
                        len(np.intersect1d(a, b, assume_unique=True))
                        for a, b in set_pairs
                    ]
                )
                n_union = np.array([len(a) + len(b) for a, b in set_pairs]) - n_shared
                overlaps = pa.record_batch(
                    {
                        "a": chunk["a"],
                        "b": chunk["b"],
                        "n_shared": n_shared,
                        "n_union": n_union,
                    }
                )
                yield overlaps.filter(
                    n_shared * threshold.denominator >= n_union * threshold.numerator
                )

    candidates = with_endpoint_values(pairs, candidate_texts, "other_prefixes")
    for ordering in ("second", "third"):
        candidates = candidates.filter(
            arrays_overlap(
                f"other_prefixes_a.{ordering}", f"other_prefixes_b.{ordering}"
            )
        )
    text_pairs = with_endpoint_values(candidates, candidate_texts, "text")
    return text_pairs.mapInArrow(
        filter_by_jaccard, "a long, b long, n_shared long, n_union long"
    )


def _build_component_members(
    docs: DataFrame, text_components: DataFrame, scratch: Scratch
) -> DataFrame:
    representative = F.min(struct(isnull("first_id"), "first_id", "digest")).alias(
        "first"
    )
    labelled_texts = text_components.join(
        scratch.store(text_components.groupBy("group").agg(representative)), "group"
    )
    is_blank = col("size") == 0
    is_representative = col("doc_id").eqNullSafe(col("first.first_id")) & (
        col("digest") == col("first.digest")
    )
    members = docs.select("doc_id", text_digest().alias("digest")).join(
        labelled_texts, "digest"
    )
    return members.select(
        "doc_id",
        col("size").alias("n_shingles"),
        when(is_blank, col("doc_id"))
        .otherwise(col("first.first_id"))
        .alias("component_id"),
        "digest",
        (is_blank | is_representative).alias("representative"),
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    max_common: int = 1 << 20,
    all_links: bool = False,
) -> NearDuplicates:
    """Link documents with a shingle Jaccard similarity of at least ``threshold`` and find the connected components.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words``
    words is a single shingle. Each component is identified by its smallest id, whose text is the ``representative``.
    ``max_common`` limits how many common shingles are broadcast for the orderings and does not affect the result.
    By default, the returned links are sufficient to connect each component. With ``all_links``, every link is
    returned and the components are unchanged.

    Every input row is returned. Null, empty or blank texts have no shingles and are never linked, even to their own
    duplicates. Duplicate rows get the same result, and a component id is null only if the component has no non-null
    id. Other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    with Scratch(docs.sparkSession) as scratch:
        set_sizes, postings, candidate_texts = _build_prefix_index(
            docs, shingle_words, min_similarity, max_common, scratch
        )
        verify = partial(_verify_pairs, candidate_texts, shingle_words, min_similarity)
        find_links = every_link if all_links else link_buckets
        links, components = find_links(
            postings, partial(_may_reach_threshold, min_similarity), verify, scratch
        )
        text_components = scratch.store(with_component(set_sizes, components))
        for endpoint in "ab":
            links = links.join(
                text_components.select("node", "first_id").toDF(
                    endpoint, f"doc_{endpoint}"
                ),
                endpoint,
            )
        links = links.select("doc_a", "doc_b", "n_shared", "n_union")
        return NearDuplicates(
            materialize(_build_component_members(docs, text_components, scratch)),
            materialize(links),
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return one representative row per component from ``find_near_duplicates``, with all input columns."""
    members = find_near_duplicates(docs, shingle_words, threshold).members
    return select_documents(docs, text_digest(), members.filter("representative"))
