"""End-to-end CLI tests, from recorded responses to the monitoring report."""

from pathlib import Path

from tests.support import add_parquet_file, make_hourly_body, make_response
from wattloom.cli import main
from wattloom.home import Home
from wattloom.queries import discover_queries


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(": ")[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_every_query_is_documented():
    documentation = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [
        name for name in discover_queries() if f"`{name}`" not in documentation
    ] == []


def test_catalog_metric_can_be_listed_and_read(spark, tmp_path, capsys):
    main(["metrics"])
    assert "DemaCome" in capsys.readouterr().out
    body = make_hourly_body({"code": "Sistema", "Hour01": "12.5"})
    add_parquet_file(
        tmp_path, "api_responses", [make_response(1, body, metric_id="DemaCome")]
    )
    read_args = ["DemaCome", "2024-01-01", "2024-01-31", "--recorded", str(tmp_path)]
    main(["read", str(tmp_path / "home"), *read_args], spark)
    assert "12.5" in capsys.readouterr().out


def test_pipeline_runs_end_to_end(spark, sample_dir, tmp_path, capsys):
    def run(command: str, *options: str) -> None:
        main([command, str(tmp_path), *options], spark)

    home = Home(spark, str(tmp_path))
    period_args = ["--start-year", "2024", "--end-year", "2024", "--end-month", "4"]
    run("lists", "--recorded", sample_dir)
    run("backfill", "--recorded", sample_dir, *period_args)
    run("load")
    run("features")
    run("train", "--quick")
    run("replay", "--batch-size", "10")
    run("score", "--batch", "1")
    assert home.predictions.read().count() + home.set_aside.read().count() == 10
    n_replayed = home.predictions.read().count()
    run("serve", sample_dir)
    n_served = home.predictions.read().count() - n_replayed
    run("stream", sample_dir)
    assert home.predictions.read().count() == n_replayed + 2 * n_served > n_replayed
    run("monitor", "--catalog-table", "report")
    assert spark.table("report").first().n_pairs > 0

    capsys.readouterr()
    run("sql", "SELECT experiment FROM runs WHERE EXISTS (SELECT 1 FROM listado_rios)")
    assert "spot_price" in capsys.readouterr().out
