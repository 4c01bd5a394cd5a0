import pytest

from rebasket.ingest import jobs
from rebasket.sources.shop import open_shop
from rebasket.sources.workspace import Workspace
from tests.comparing import assert_matches_reference_sql
from tests.shops import (
    LINES_HEADER,
    make_edge_case_shop,
    make_delivery_rows,
    write_shop,
)


def test_quarantine_records_rejection_reason_for_each_line(spark, tmp_path):
    # Synthetic lines, each with a single validation error.
    line_errors = {
        "": "empty_line",
        LINES_HEADER: "repeated_header",
        '1,"2,3,1': "broken_quoting",
        "1,2,3": "wrong_field_count",
        '1,"",3,1': "missing_product_id",
        "-1,2,3,1": "bad_order_id",
        f"1,2,{2**31},1": "bad_add_to_cart_order",
        "1,2,3,2": "bad_reordered",
    }
    raw_rows = make_delivery_rows(
        ("prior/1.csv", 1, [LINES_HEADER, *line_errors, '007,"8",,']),
        (
            "prior/2.csv",
            1,
            ["product_id,order_id,add_to_cart_order,reordered", "1,1,1,1"],
        ),
        ("prior/3.csv", 1, [None, "2,2,2,1"]),
        ("other/1.csv", 1, [LINES_HEADER, "3,3,3,1"]),
    )
    loaded = jobs.ingest_lines_csv(
        spark, write_shop(tmp_path / "data", {"lines_csv": raw_rows}), tmp_path
    )

    assert [tuple(row) for row in loaded.collect()] == [(10, "prior", 7, 8, None, None)]
    quarantine = Workspace(spark, tmp_path).table("lines_csv_quarantine").read()
    file_errors = {
        "1,1,1,1": "wrong_header",
        "2,2,2,1": "missing_header",
        "3,3,3,1": "unknown_folder",
    }
    assert (
        dict(quarantine.select("raw_line", "reason").collect())
        == line_errors | file_errors
    )
    assert {"file_name", "line_no"} <= set(quarantine.columns)


@pytest.mark.parametrize("table", ["orders_csv", "lines_csv", "catalog_csv"])
def test_every_line_is_either_loaded_or_quarantined(
    spark, awkward_dir, tmp_path, table
):
    loaded = getattr(jobs, f"ingest_{table}")(spark, awkward_dir, tmp_path)
    rejected = Workspace(spark, tmp_path).table(f"{table}_quarantine").read()
    input_lines = open_shop(spark, awkward_dir).table(table).filter("line_no > 1")
    processed_ids = loaded.select("line_id").union(rejected.select("line_id"))
    assert sorted(processed_ids.collect()) == sorted(
        input_lines.select("line_id").collect()
    )


def test_orders_upsert_is_idempotent_and_independent_of_arrival_order(
    spark, awkward_dir, tmp_path
):
    tables = make_edge_case_shop()
    for batch_id, file_numbers in enumerate(["3", "12", "2"]):
        batch = [
            row
            for row in tables["orders_csv"]
            if row[1][len("orders/")] in file_numbers
        ]
        data_dir = write_shop(
            tmp_path / f"data{batch_id}", tables | {"orders_csv": batch}
        )
        merged = jobs.orders_upsert(spark, data_dir, tmp_path / "out")
    assert_matches_reference_sql(merged, "orders_upsert", awkward_dir)
    assert spark.read.parquet(
        Workspace(spark, tmp_path / "out").table("current_orders").latest().path
    ).isEmpty()
