import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from rebasket.llm.secret_scan import MASK
from rebasket.llm.tables import SCHEMAS
from rebasket.sources.workspace import Workspace
from tests.llm.corpora import (
    row_multiset,
    make_documents,
    apply_random_edits,
    random_words,
)
from tests.llm.test_packing import count_sequences, expected_pieces


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(11)
    clean_rows = [(n, " ".join(random_words(rng, 150)), "ka") for n in range(40)]
    clean_rows += [
        (n, " ".join(random_words(rng, 150, "st ein ung ch er ü")), "st")
        for n in range(40, 80)
    ]
    clean_rows += [
        (None, " ".join(random_words(rng, 80)), None),
        (5, " ".join(random_words(rng, 40_000)), "ka"),
    ]
    # This token is a fake credential generated for the test.
    secret_row = (
        90,
        f'{" ".join(random_words(rng, 150))} token = "{rng.getrandbits(160):040x}"',
        "ka",
    )
    unknown_lang_rows = [
        (100, None, "ka"),
        (101, "", None),
        (102, "το γρήγορο καφέ αλεπού πηδά", None),
    ]
    exact_duplicates = [
        (110, clean_rows[1][1].replace(" ", "\n "), "ka"),
        clean_rows[2],
    ]
    near_duplicates = [
        (
            120,
            " ".join(apply_random_edits(rng, clean_rows[3][1].upper().split(), 1)),
            "ka",
        )
    ]
    rows = [
        (*row, None, len(row[1] or ""))
        for row in (
            *clean_rows,
            secret_row,
            *near_duplicates,
            *exact_duplicates,
            *unknown_lang_rows,
        )
    ]
    docs = make_documents(spark, rows, SCHEMAS["documents"])
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    packed = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()

    masked_text = f'{secret_row[1][:-41]}{MASK}"'
    final_rows = [
        *rows[: len(clean_rows)],
        (90, masked_text, "ka", None, len(masked_text)),
    ]
    for (stage_name, _), expected_rows in zip(
        corpus_pipeline.STAGES, (rows[:-3], rows[:-5], rows[:-6], final_rows)
    ):
        stage_df = Workspace(spark, f"{tmp_path}/out").table(stage_name).read()
        assert stage_df.dtypes == docs.dtypes
        assert row_multiset(stage_df) == row_multiset(
            make_documents(spark, expected_rows, SCHEMAS["documents"])
        ), stage_name
    pieces = expected_pieces([row[:2] for row in final_rows], "byte_bpe_50k.json", 1024)
    assert row_multiset(
        (*piece[:4], piece.token_ids) for piece in packed
    ) == row_multiset(pieces)
    assert count_sequences(packed, 1024) < len(packed)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    pq.write_table(
        pa.table(make_documents(spark, [], SCHEMAS["documents"]).toArrow()),
        tmp_path / "documents.parquet",
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
