"""End-to-end tests for the CLI workflows documented in the README."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.odd_tables import TABLES
from tests.support import assert_same_rows, run_sql, write_text_files
from wayline.cli import COMMANDS, build_parser, main
from wayline.functions.geo import Region
from wayline.operators.centers import Centers
from wayline.plans import flights_sql, pickups_sql, streams_sql
from wayline.plans.catalog import PLANS


def wayline(command: str) -> None:
    main(command.split())


@pytest.mark.parametrize("command", ["", *COMMANDS])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        wayline(f"{command} --help")
    assert capsys.readouterr().out.startswith("usage: wayline")


def test_all_commands_and_plans_are_documented():
    root = Path(__file__).parents[1]
    for doc_path, names in (("README.md", COMMANDS), ("docs/plans.md", PLANS)):
        assert [
            name for name in names if f"`{name}`" not in (root / doc_path).read_text()
        ] == []


def test_parses_options_into_job_parameter_types():
    args = build_parser().parse_args(
        "cluster-fires in model out --lookups 42.3,-112.2 --region 1,2,-4,-3".split()
    )
    assert (args.lookups, args.region) == ([(42.3, -112.2)], Region(1, 2, -4, -3))


@pytest.mark.parametrize(
    "command",
    ["ingest cars in out", "plan unknown data", "train-forest a b --settings 1,2"],
)
def test_rejects_invalid_arguments_before_starting_spark(command):
    with pytest.raises(SystemExit, match="2"):
        wayline(command)


def test_plan_and_sql_commands(spark, odd_dir, tmp_path, capsys):
    wayline(f"plan top_delayed_routes {odd_dir} --output-folder {tmp_path} --show 0")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result"),
        run_sql(odd_dir, flights_sql.TOP_DELAYED_ROUTES),
    )
    main(
        [
            "sql",
            "SELECT DISTINCT decode_pickup(payload).reason FROM pickup_messages",
            odd_dir,
        ]
    )
    assert "too_few_fields" in capsys.readouterr().out


def test_streams_archived_messages_into_keyed_table(spark, odd_dir, tmp_path, capsys):
    input_dir = f"{tmp_path}/inbox"
    model_dir = f"{tmp_path}/model"
    target_dir = f"{tmp_path}/target"
    wayline(f"deploy-centers {odd_dir}/pickup_centers.parquet {model_dir}")
    wayline(f"deliver-messages {odd_dir}/pickup_messages.parquet {input_dir}")
    wayline(f"stream-to-console {input_dir} {model_dir} {tmp_path}/trial")
    assert (
        "\nBatch 0\n_id | dt | lat | lon | base | cid | clat | clon\n"
        in capsys.readouterr().out
    )
    wayline(
        f"stream-pickups {input_dir} {model_dir} {target_dir} {tmp_path}/checkpoint"
    )
    wayline(f"read pickups {target_dir} --output-folder {tmp_path}")
    result_df = spark.read.parquet(f"{tmp_path}/result").select(
        "_id", "dt", "lat", "lon", "base", "cid", "clat", "clon"
    )
    assert_same_rows(result_df, run_sql(odd_dir, streams_sql.PICKUP_STREAM_JOB))


def test_assigns_points_and_refines_centers(spark, odd_dir, tmp_path):
    model_dir = f"{tmp_path}/model"
    wayline(f"deploy-centers {odd_dir}/pickup_centers.parquet {model_dir}")
    wayline(f"assign-points {odd_dir}/pickups.parquet {model_dir} {tmp_path}")
    wayline(f"refine-centers {odd_dir}/pickups.parquet {model_dir} --max-iterations 1")
    assigned_df = spark.read.parquet(f"{tmp_path}/assigned").drop("sq_dist")
    assert_same_rows(assigned_df, run_sql(odd_dir, pickups_sql.PICKUP_NEAREST_CENTER))
    expected_centers = run_sql(
        odd_dir,
        f"SELECT cid, new_clat, new_clon FROM ({pickups_sql.PICKUP_KMEANS_STEP})",
    )
    assert_same_rows(Centers.load(spark, model_dir).rows, expected_centers)


def test_trains_forest_and_scores_new_flight_files(spark, odd_dir, tmp_path):
    input_dir = write_text_files(tmp_path / "in", TABLES["flight_lines"])
    wayline(
        f"train-forest {odd_dir}/flights.parquet {tmp_path}/model --settings 16,3,5,entropy"
    )
    wayline(f"score-flights {input_dir} {tmp_path}/model {tmp_path}/out --show 0")
    predictions_df = spark.read.parquet(f"{tmp_path}/out/forecasts")
    mean_scores = dict(
        predictions_df.groupBy(predictions_df.crsdephour >= 17).avg("score").collect()
    )
    assert mean_scores[True] > mean_scores[False] + 0.1
