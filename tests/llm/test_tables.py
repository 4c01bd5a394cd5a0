from rebasket.llm.tables import build_bitmap_filter


def test_bitmap_filter_keeps_all_keys_and_is_not_inlined_in_plan(spark, capsys):
    keys = range(0, 50_000, 100)
    filtered_df = spark.range(50_000).filter(
        build_bitmap_filter(spark.range(keys.start, keys.stop, keys.step), "id")
    )
    matched_ids = {row.id for row in filtered_df.collect()}
    assert matched_ids >= set(keys) and len(matched_ids) < 1.1 * len(keys)
    filtered_df.explain()
    assert len(capsys.readouterr().out) < 10_000
