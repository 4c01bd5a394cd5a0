"""Streams between batches: late arrivals, crashes and restarts."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from rebasket.models.boosting import BoostingSettings, ReorderModel
from rebasket.plans.feature_build import FeatureBuild
from rebasket.sources.schemas import DELIVERED_TEXT, LINES, ORDERS, PRODUCTS
from rebasket.sources.shop import open_shop
from rebasket.sources.workspace import ChangedInputsError, Table, Workspace
from rebasket.streaming import jobs, predictions
from rebasket.streaming.deliveries import LineLoader
from rebasket.streaming.features import track_baskets, track_products
from rebasket.streaming.runtime import BATCH_LIMIT_SETTING, read_file_stream
from tests.comparing import assert_matches_reference_sql
from tests.settings import session_settings
from tests.shops import (
    LINES_HEADER,
    TINY_SHOP,
    make_delivery_rows,
    write_parquet,
    write_shop,
)


def write_stream_file(folder, schema, rows) -> None:
    folder.mkdir(exist_ok=True)
    write_parquet(folder / f"live-{len(list(folder.iterdir()))}.parquet", rows, schema)


@pytest.mark.parametrize(
    "job",
    [jobs.stream_pair_features, jobs.stream_lines_upsert],
    ids=lambda job: job.__name__,
)
@pytest.mark.parametrize("moment", ["before the write", "after the write"])
def test_a_crash_in_the_second_batch_loses_and_doubles_nothing(
    spark, sample_dir, tmp_path, monkeypatch, job, moment
):
    upsert = Table.upsert

    def crashing_upsert(table, rows, batch):
        if batch != "batch.1" or moment == "after the write":
            upsert(table, rows, batch)
        if batch == "batch.1":
            raise ConnectionError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patch.setattr(Table, "upsert", crashing_upsert)
        job(spark, sample_dir, tmp_path)
    assert_matches_reference_sql(
        job(spark, sample_dir, tmp_path), job.__name__, sample_dir
    )


def test_a_backfilled_table_carries_on_with_live_files(spark, tiny_dir, tmp_path):
    jobs.stream_product_features(spark, tiny_dir, tmp_path)
    home = tmp_path / "stream_product_features"
    table = Workspace(spark, home).table("features", ["product_id"])
    lines = read_file_stream(spark, f"{home}/arrivals/prior_lines", LINES)
    query = track_products(
        lines, open_shop(spark, tiny_dir).products, table, every="1 second"
    )
    try:
        write_stream_file(home / "arrivals" / "prior_lines", LINES, [(500, 1, 1, 1)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert table.read().filter("product_id = 1").first()[:4] == (1, 6, 3, 0.5)


def test_a_folder_of_files_is_streamed_in_place_within_the_byte_limit(
    spark, tiny_dir, tmp_path
):
    write_parquet(tmp_path / "products.parquet", TINY_SHOP["products"], PRODUCTS)
    for start in range(0, 14, 2):
        write_stream_file(
            tmp_path / "prior_lines.parquet",
            LINES,
            TINY_SHOP["prior_lines"][start : start + 2],
        )
    largest = max(
        path.stat().st_size for path in (tmp_path / "prior_lines.parquet").iterdir()
    )
    with session_settings(spark, {BATCH_LIMIT_SETTING: str(largest)}):
        streamed = jobs.stream_product_features(spark, tmp_path, tmp_path / "out")
    assert_matches_reference_sql(streamed, "product_features", tiny_dir)
    assert len(list(tmp_path.glob("out/*/features/*-changes-batch.*"))) == 7
    assert not list(tmp_path.glob("out/*/arrivals"))


def test_a_stream_refuses_to_resume_on_changed_input(spark, tmp_path):
    jobs.stream_user_features(spark, write_shop(tmp_path / "data", TINY_SHOP), tmp_path)
    write_parquet(
        tmp_path / "data" / "prior_lines.parquet", TINY_SHOP["prior_lines"] * 2, LINES
    )
    with pytest.raises(ChangedInputsError, match="use a new folder"):
        jobs.stream_user_features(spark, tmp_path / "data", tmp_path)


def test_a_basket_waits_for_its_other_half(spark, tmp_path):
    table = Workspace(spark, tmp_path).table("baskets", ["order_id"])

    def after(orders, lines) -> dict:
        write_stream_file(
            tmp_path / "orders",
            ORDERS,
            [(order_id, 7, split, 1, 0, 0, None) for order_id, split in orders],
        )
        write_stream_file(tmp_path / "lines", LINES, [(*line, 1, 0) for line in lines])
        streams = read_file_stream(
            spark, f"{tmp_path}/orders", ORDERS
        ), read_file_stream(spark, f"{tmp_path}/lines", LINES)
        track_baskets(*streams, table).awaitTermination()
        return {
            row.order_id: (row.match_state, row.n_lines, row.product_ids)
            for row in table.read().collect()
        }

    assert after([(1, "prior"), (3, "test")], [(2, 5)]) == {
        1: ("no_lines", 0, []),
        2: ("no_order", 1, [5]),
    }
    assert after([(2, "train")], [(1, 9), (2, 5), (2, 4)]) == {
        1: ("matched", 1, [9]),
        2: ("matched", 3, [4, 5]),
    }


def test_lines_wait_for_a_late_header_and_old_versions_do_not_win(spark, tmp_path):
    newer_header, newer, broken, older_header, older = make_delivery_rows(
        ("prior/2.csv", 9, [LINES_HEADER, "1,2,,1", "1,2"]),
        ("prior/1.csv", 1, [LINES_HEADER, "1,2,5,0"]),
    )
    open_loader = partial(LineLoader, Workspace(spark, tmp_path))

    def after(*text) -> list[tuple]:
        write_stream_file(tmp_path / "text", DELIVERED_TEXT, text)
        open_loader().start(
            read_file_stream(spark, f"{tmp_path}/text", DELIVERED_TEXT)
        ).awaitTermination()
        return [
            tuple(row)
            for row in open_loader()
            .lines.read()
            .select("add_to_cart_order", "n_versions")
            .collect()
        ]

    assert after(newer, broken) == []
    assert after(newer_header, older_header) == [(None, 1)]
    assert after(older) == [(None, 2)]
    assert [row.reason for row in open_loader().quarantine.read().collect()] == [
        "wrong_field_count"
    ]
    assert open_loader().waiting.read().isEmpty()


def test_a_batch_picks_its_users_pairs_without_a_shuffle(
    spark, tiny_dir, tmp_path, no_broadcasts, monkeypatch, capsys
):
    features = FeatureBuild(open_shop(spark, tiny_dir), Workspace(spark)).features
    table = Workspace(spark, tmp_path).table("baskets")
    assemble = predictions.assemble_matrix

    def explaining_assemble(targets, theirs):
        theirs.pairs.explain()
        return assemble(targets, theirs)

    monkeypatch.setattr(predictions, "assemble_matrix", explaining_assemble)
    write_stream_file(tmp_path / "orders", ORDERS, TINY_SHOP["shop_orders"])
    orders = read_file_stream(spark, f"{tmp_path}/orders", ORDERS)
    untrained = ReorderModel(None, BoostingSettings(), 0, 0)
    predictions.predict_arrivals(orders, features, untrained, table).awaitTermination()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert [basket[:3] for basket in table.read().collect()] == [(70, 2, "1 3")]
