import hashlib
import random
import re
from collections import defaultdict

import pytest

from rebasket.llm import jobs
from rebasket.llm.exact_dedup import drop_exact_duplicates, group_exact_duplicates
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_multiset,
    make_documents,
    run_reference_sql,
)


def brute_force(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


@pytest.mark.parametrize("max_copies", [5, 10_000])
def test_group_keys_map_one_to_one_to_normalized_texts(
    spark, no_broadcasts, max_copies
):
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices("aé \n", k=rng.randint(0, 6)))) for n in range(300)]
    rows += [(300 + n, "abcd" * (n // 2)) for n in range(16)] + [
        (400 + n, "abcd the same") for n in range(150)
    ]
    rows += [*EDGE_CASE_ROWS, (None, "word")]
    grouped_df = group_exact_duplicates(
        make_documents(spark, rows), block_bytes=4, max_copies=max_copies
    )
    assert row_multiset(grouped_df.drop("level", "name")) == row_multiset(
        brute_force(rows)
    )
    group_keys = grouped_df.select("text_sha256", "level", "name").distinct().collect()
    assert (
        len({row[0] for row in group_keys})
        == len({row[1:] for row in group_keys})
        == len(group_keys)
    )


def test_keeps_one_full_row_per_group_including_long_texts(spark):
    long_text = "0123456789 " * 30_000
    rows = [
        (3, long_text),
        (1, long_text.replace(" ", "\t ")),
        (2, long_text + "x"),
        (4, long_text[:-2] + "x "),
        *EDGE_CASE_ROWS,
    ]
    docs = make_documents(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert row_multiset(deduplicated_df.select("doc_id", "text")) == row_multiset(
        {row for row in rows if row[0] not in (3, 9002)}
    )


def test_drop_exact_duplicates_handles_empty_input(spark):
    assert drop_exact_duplicates(make_documents(spark, [])).count() == 0


def test_job_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        jobs.exact_duplicates(spark, sample_dir),
        run_reference_sql("exact_duplicates", sample_dir),
    )
