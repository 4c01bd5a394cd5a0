"""Tests that bucketed tables return the same rows as unbucketed tables without shuffling the stored data."""

import pytest
from pyspark.sql import functions as F

from rebasket.features.jobs import pair_features_refresh
from rebasket.sources import buckets, workspace
from rebasket.sources.buckets import BucketedTable
from rebasket.sources.scratch import create_small_table
from rebasket.sources.workspace import Table
from rebasket.streaming.jobs import stream_pair_features
from tests.comparing import assert_matches_reference_sql

pytestmark = pytest.mark.usefixtures("no_broadcasts")

KEY = ["user", "item"]


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_table(
        spark, values, "user int, item int, n bigint"
    )


def add_up(parts):
    return parts.groupBy(*KEY).agg(F.sum("n").alias("n"))


def test_reads_match_unbucketed_table_after_all_write_operations(
    spark, rows, tmp_path, monkeypatch
):
    path = f"{tmp_path}/the shop's 100% stock"
    Table(spark, path, KEY).replace(rows((1, 1, 1), (1, 2, 2), (2, 1, 3), (3, 1, 4)))
    BucketedTable(spark, path, KEY, lambda: 3).upsert(
        rows((1, 1, 5)), deleted=rows((2, 1, 0), (3, 1, 0))
    )
    table = BucketedTable(spark, path, KEY, lambda: 7)
    for _ in range(2):
        table.fold_in(rows((1, 1, 10), (2, 1, 20), (4, 1, 30)), add_up, "once")
    expected = [(1, 1, 15), (1, 2, 2), (2, 1, 20), (4, 1, 30)]
    assert (
        sorted(table.read().collect())
        == sorted(Table(spark, path, KEY).read().collect())
        == expected
    )
    assert table.n_buckets == 3

    monkeypatch.setattr(workspace, "COMPACT_AFTER", 2)
    monkeypatch.setattr(buckets, "_ROWS_PER_BUCKET", 1)
    table.compact_if_due()
    table.fold_in(rows((4, 1, 1)), add_up, "later")
    assert sorted(table.read().collect()) == [*expected[:3], (4, 1, 31)]
    assert table.n_buckets == 4
    assert not [entry for entry in spark.catalog.listTables() if not entry.isTemporary]


def test_refreshed_pairs_are_read_without_shuffle(spark, tiny_dir, capsys):
    pairs = pair_features_refresh(spark, tiny_dir)
    pairs.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert_matches_reference_sql(pairs, "pair_features_refresh", tiny_dir)


def test_streamed_pairs_are_read_without_shuffle(spark, tiny_dir, capsys):
    pairs = stream_pair_features(spark, tiny_dir)
    pairs.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert_matches_reference_sql(pairs, "stream_pair_features", tiny_dir)
