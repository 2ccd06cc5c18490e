"""End-to-end tests of CLI workflows, using synthetic input files."""

import json

import pytest

from feedmill import commands
from feedmill.cli import main
from feedmill.plans.indicators.sql import CURATED_PANEL_FROM_RESPONSES
from feedmill.registry import collect_public_functions
from tests.support import assert_rows_equal, run_sql


@pytest.fixture
def run(lake, capsys):
    def run_command(command_line: str, *extra_args: str, status: int = 0) -> str:
        argv = [
            *command_line.split(),
            *extra_args,
            "--lake",
            lake.root,
            "--database",
            lake.database,
        ]
        assert main(argv) == status
        return capsys.readouterr().out

    return run_command


def test_every_command_prints_help(capsys):
    for name in collect_public_functions(commands):
        with pytest.raises(SystemExit, match="0"):
            main([name.replace("_", "-"), "--help"])
        assert "--lake" in capsys.readouterr().out


def test_crawl_file_produces_places_metrics_and_reviews(run, lake, tmp_path):
    crawl_path = tmp_path / "crawl.json"
    cafe = {"title": "Corner", "totalScore": 4.5, "categories": ["Cafe"]}
    crawl_path.write_text(
        json.dumps([{**cafe, "reviews": [{"name": "Ann"}]}, {"totalScore": 4}])
    )

    assert json.loads(run(f"publish-places --place-files {crawl_path}"))["places"] == 2
    run(f"publish-places --place-files {tmp_path}/absent.json", status=1)
    assert "Corner" in run("rank-places --word CAFE")
    run(f"store-snapshot --place-files {crawl_path} --on 2025-01-02")
    run(f"store-snapshot --place-files {tmp_path}/absent.json --on 2025-01-02")
    assert "4.25" in run("show-metrics --on 2025-01-02")
    run(f"stage-reviews --place-files {crawl_path}")
    run(f"load-reviews --staged-files {lake.root}")
    assert "Ann" in run("sql --statement", "SELECT author_name FROM reviews LIMIT 10")


def test_exit_status_reflects_mart_validation_result(run, tmp_path):
    header = "order_id,customer_id,product_id,order_date,quantity\n"
    (tmp_path / "raw_customers.csv").write_text(
        "customer_id,customer_name,city\n1,Ann,Bay\n"
    )
    (tmp_path / "raw_products.csv").write_text(
        "product_id,product_name,price\np1,Pen,5\n"
    )
    run("build-marts", status=1)
    for orders, status in (("1,1,p1,2024-01-01,2", 0), ("1,9,p1,,2\n2,1,p1,,two", 1)):
        (tmp_path / "raw_orders.csv").write_text(header + orders)
        run(f"load-seeds --seeds {tmp_path}")
        run("build-marts --strict", status=status)
        run("build-marts")
        run("check-marts", status=status)
    assert "fact_sales/00000001-snapshot" in run("list-superseded")


def test_individual_indicator_stages_match_full_refresh(run, lake, sample_dir):
    run(f"ingest-hdi --hdi-responses {sample_dir}/hdi_responses.parquet")
    run(
        f"ingest-wdi --wdi-responses {sample_dir}/wdi_responses.parquet"
        f" --tracked-countries {sample_dir}/tracked_countries.parquet"
    )
    run(f"clean-hdi --hdi-raw {lake.path('raw', 'hdi')}")
    run(f"clean-wdi --wdi-raw {lake.path('raw', 'wdi')}")
    for command in ("integrate", "derive", "categorize"):
        run(command)
    expected = run_sql(CURATED_PANEL_FROM_RESPONSES, sample_dir).fetchall()
    assert_rows_equal(lake.table("indicators"), expected)

    code, name, year, *_ = max(expected)
    trend = commands.show_trend(lake, code).collect()
    assert [row.year for row in trend] == sorted(
        row[2] for row in expected if row[0] == code
    )
    assert f"|NULL|{len(expected)} " in run("correlate")
    exported = json.loads(
        run(f"export-details --years {year - 3} {year} --names", name)
    )
    assert exported["rows"] == sum(
        row[1] == name and 0 <= year - row[2] <= 3 for row in expected
    )


@pytest.mark.parametrize(
    ("command", "inputs", "table"),
    [
        ("update-metrics --run-dates 2025-03-03", ["place_files"], "daily_metrics"),
        ("merge-metrics", ["metric_loads"], "daily_metrics"),
        ("curate", ["hdi_raw", "wdi_raw"], "indicators"),
        ("load-sales", ["raw_orders", "raw_products", "raw_customers"], "raw_products"),
        (
            "merge-orders --before 2024-06-01",
            ["raw_orders", "raw_products"],
            "order_lines",
        ),
        ("stream-metrics", ["place_files"], "daily_metrics"),
        ("stream-places", ["places_raw"], "current_places"),
        ("stream-ratings", ["places_raw"], "hourly_ratings"),
        ("stream-observations", ["wdi_responses"], "latest_observations"),
        ("stream-sales", ["raw_orders", "raw_products"], "daily_sales"),
    ],
)
def test_command_populates_table_from_parquet(
    run, lake, awkward_dir, command, inputs, table
):
    options = [
        f"--{name.replace('_', '-')}={awkward_dir}/{name}.parquet" for name in inputs
    ]
    run(command, *options)
    assert not lake.table(table).isEmpty()


def test_stream_rejects_source_directory_containing_lake(run, tmp_path):
    run(f"stream-uploads --place-files {tmp_path}", status=1)


def test_named_query_is_saved_as_table(run, lake, awkward_dir):
    assert "malformed" in run(f"query --name place_file_status --data {awkward_dir}")
    assert lake.table_names() == ["place_file_status"]
