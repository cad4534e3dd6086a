"""Tests for the end-to-end rebuild pipeline from CSV exports and its CLI."""

import pytest

from marketlens import cli
from marketlens.jobs import closing
from marketlens.jobs.rebuild import RebuildPipeline, RebuildError
from marketlens.operators.attribution import apply_channels, get_tracked_channels
from marketlens.operators.finance import (
    compute_daily_pnl_from_facts,
    compute_item_financials_from_facts,
)
from marketlens.operators.warehouse import fact_orders
from marketlens.plans.finance_sql import DAILY_PNL, ITEM_FINANCIALS, daily_pnl_query
from marketlens.plans.inputs import InputTables
from marketlens.plans.media_sql import MARKETING_DAILY
from marketlens.session import materialize
from marketlens.sources.schemas import SCHEMAS
from marketlens.sources.store import TableStore
from marketlens.sources.tables import DataFolder
from tests.support import (
    Dataset,
    assert_same_rows,
    collect_sorted_tuples,
    write_exports,
    write_data_folder,
)


def run(*args):
    return cli.main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def exports(small, tmp_path_factory):
    return write_exports(small, tmp_path_factory.mktemp("shop") / "exports")


@pytest.fixture(scope="module")
def root(spark, small, exports, tmp_path_factory):
    """Return the output directory of an uninterrupted rebuild."""
    root_dir = str(tmp_path_factory.mktemp("root"))
    assert (
        run("rebuild", "--exports", exports, "--data", small.folder, "--root", root_dir)
        == 0
    )
    return root_dir


def test_daily_pnl_uses_modelled_spend_and_attributed_channels(spark, small, root):
    warehouse = TableStore(spark, f"{root}/dwh")
    spend_sql = f"""
        SELECT date_id, sum(spend) AS spent, sum(spend) FILTER (has_orders) AS won
        FROM ({MARKETING_DAILY})
        LEFT JOIN (SELECT DISTINCT date_id, marketing_channel AS channel, true AS has_orders
                   FROM drawn) USING (date_id, channel)
        GROUP BY date_id"""
    expected = small.sql(
        daily_pnl_query(spend_sql), drawn=warehouse["order_attribution"]
    )
    assert_same_rows(warehouse["fact_daily_pnl"], expected)


def test_resumed_run_matches_uninterrupted_run(
    spark, small, exports, root, tmp_path, monkeypatch
):
    raw, warehouse = (
        TableStore(spark, str(tmp_path / name)) for name in ("raw", "dwh")
    )
    pipeline = RebuildPipeline(exports, DataFolder(spark, small.folder), raw, warehouse)
    with monkeypatch.context() as patch, pytest.raises(
        RebuildError, match="close_books"
    ) as exc_info:
        patch.setattr(closing, "seller_subscriptions", lambda facts: 1 / 0)
        pipeline.run("nightly")
    assert [result.outcome for result in exc_info.value.results] == ["done"] * 4 + [
        "failed"
    ]
    assert not {"fact_financials", "fact_daily_pnl", "products_enriched"} & set(
        warehouse.names()
    )

    assert [result.outcome for result in pipeline.run("nightly")] == ["skipped"] * 4 + [
        "done"
    ] * 3
    baseline = TableStore(spark, f"{root}/dwh")
    assert warehouse.names() == baseline.names()
    for name in baseline.names():
        assert_same_rows(warehouse[name], baseline[name])


def test_malformed_export_fails_run_and_leaves_warehouse_unchanged(
    spark, small, root, tmp_path
):
    exports_dir = write_exports(small, tmp_path / "exports")
    with open(f"{exports_dir}/orders.csv", "a") as file:
        file.write("a line that is made up to break the file\n")
    raw, warehouse = (TableStore(spark, f"{root}/{name}") for name in ("raw", "dwh"))
    commits_before = warehouse.commits()
    with pytest.raises(RebuildError, match="ingest_exports") as exc_info:
        RebuildPipeline(
            exports_dir, DataFolder(spark, small.folder), raw, warehouse
        ).run()
    (result,) = exc_info.value.results
    assert result.outcome == result.details["raw_orders"] == "failed"
    assert result.details["raw_reviews"] == "loaded"
    assert (
        run("rebuild", "--exports", exports_dir, "--data", small.folder, "--root", root)
        == 1
    )
    assert warehouse.commits() == commits_before


def test_rebuild_uses_custom_period_and_logs_out_of_range_rows(spark, tmp_path, caplog):
    tables = {name: [{}] for name in SCHEMAS}
    tables["raw_orders"] = [{"order_purchase_timestamp": "2025-03-02"}]
    tables["media_feed"] = [
        {"date_id": 20250302, "spend": 70},
        {"date_id": 20250401, "spend": 9},
    ]
    data = Dataset(write_data_folder(tmp_path / "data", tables))
    path_args = (
        "--exports",
        write_exports(data, tmp_path / "csv"),
        "--data",
        data.folder,
    )
    period_args = (
        "--period",
        "2025-03-01",
        "2025-03-31",
        "--calendar",
        "2025-03-01",
        "2025-03-31",
    )
    assert run("rebuild", *path_args, "--root", tmp_path, *period_args) == 0
    warehouse = TableStore(spark, f"{tmp_path}/dwh")
    days_with_spend = warehouse["fact_daily_pnl"].filter("total_marketing_spend > 0")
    assert collect_sorted_tuples(
        days_with_spend, "date_id", "total_marketing_spend"
    ) == [(20250302, 70)]
    assert warehouse["dim_date"].count() == 31
    assert "1 rows of media_feed lie outside" in caplog.text


def test_financials_from_fact_table_match_orders_and_items(spark, awkward, plan_of):
    inputs = InputTables(spark, awkward.folder)
    facts = apply_channels(
        fact_orders(inputs.orders, inputs.items), get_tracked_channels(inputs.ledger)
    )
    finance_inputs = materialize(facts), inputs.sellers, inputs.feed
    assert_same_rows(
        compute_item_financials_from_facts(*finance_inputs),
        awkward.sql(ITEM_FINANCIALS),
    )
    assert_same_rows(
        compute_daily_pnl_from_facts(*finance_inputs), awkward.sql(DAILY_PNL)
    )
    assert "Arguments: hashpartitioning(order_id" not in plan_of(
        compute_daily_pnl_from_facts(*finance_inputs)
    )


def test_rebuild_without_exports_exits_with_error(spark, small, tmp_path):
    empty_dir = str(tmp_path)
    assert (
        run(
            "rebuild",
            "--exports",
            empty_dir,
            "--data",
            small.folder,
            "--root",
            empty_dir,
        )
        == 1
    )


def test_cli_audits_and_queries_stored_tables(root, capsys):
    assert run("audit", "--root", root) == 0
    assert "Deduplicate Source" in capsys.readouterr().out
    query = """
        SELECT min(frequency)
        FROM violation_grain_duplication JOIN dwh.fact_orders USING (order_id)"""
    assert run("sql", "--root", root, query) == 0
    assert "|2 " in capsys.readouterr().out


def test_cli_runs_scenario_on_stored_raw_tables(spark, small, root, tmp_path):
    options = (
        "--root",
        root,
        "--data",
        small.folder,
        "--period",
        "2018-01-01",
        "2018-01-31",
    )
    assert run("scenario", "Easy", tmp_path, *options, "--completed") == 0
    assert list(tmp_path.glob("fact_financials/*.csv"))
    assert (
        "weight_imputed"
        in spark.read.csv(f"{root}/latest/dim_products", header=True).columns
    )
    assert spark.read.csv(f"{root}/latest/dim_date", header=True).count() == 31


def test_cli_lists_queries_and_writes_results(spark, small, tmp_path, capsys):
    assert run("list") == 0
    assert "top_categories" in capsys.readouterr().out
    output_path = str(tmp_path / "top")
    assert (
        run("query", "top_categories", "--data", small.folder, "--output", output_path)
        == 0
    )
    assert collect_sorted_tuples(spark.read.parquet(output_path), "position") == [
        (n,) for n in range(1, 11)
    ]
