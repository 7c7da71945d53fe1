"""Tests for streaming jobs with small micro-batches, crashes and restarts."""

from __future__ import annotations

import json
import sys
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial
from itertools import pairwise, product
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import day, udf

from tests import brute_force
from tests.odd_tables import TABLES
from tests.support import (
    assert_same_rows,
    records,
    run_sql,
    write_parquet_tables,
    write_text_files,
)
from wayline.cli import STREAM_TABLES
from wayline.operators.centers import Centers
from wayline.plans import shared_sql, streams, streams_sql
from wayline.sources import schemas
from wayline.sources.messages import ARRIVAL_ORDER, decode_messages
from wayline.sources.tables import read_table
from wayline.streaming import (
    deliveries,
    demand,
    external_store,
    offsets,
    online_centers,
    pickups,
)
from wayline.streaming.inputs import BatchedParquetSource, KafkaSource
from wayline.streaming.runner import StopCondition

DEPLOYED_CENTERS = brute_force.extract_centers(TABLES["pickup_centers"])


@pytest.fixture
def run(spark, odd_dir, tmp_path):
    """Return a streaming job's source and paths, with the model deployed and four unordered batches staged."""
    source = BatchedParquetSource(f"{tmp_path}/inbox", batch_size=150, file_size=50)
    source.deliver(read_table(spark, odd_dir, "pickup_messages"))
    paths = {name: f"{tmp_path}/{name}" for name in ("model", "target", "checkpoint")}
    Centers.from_table(read_table(spark, odd_dir, "pickup_centers")).save(
        spark, paths["model"]
    )
    return SimpleNamespace(source=source, **paths)


def crash_and_resume(job, checkpoint_dir: str) -> None:
    """Run one batch, delete its commit log entry to simulate a crash, then restart and drain the source."""
    job(checkpoint_dir, StopCondition.FIRST_BATCH)
    for name in ("0", ".0.crc"):
        Path(checkpoint_dir, "commits", name).unlink()
    job(checkpoint_dir, StopCondition.DRAINED)


def assert_matches_sql(df, odd_dir: str, statement: str) -> None:
    columns = [column for column, *_ in run_sql(odd_dir, f"DESCRIBE {statement}")]
    assert_same_rows(df.select(*columns), run_sql(odd_dir, statement))


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        pytest.param(
            pickups.upsert_pickups,
            "pickups",
            streams_sql.PICKUP_STREAM_RESTART,
            id="upsert",
        ),
        pytest.param(
            pickups.append_pickups,
            "pickup_log",
            streams_sql.STREAM_ENRICHED_PICKUPS,
            id="append",
        ),
        pytest.param(
            demand.count_hourly,
            "hourly_counts",
            streams_sql.STREAM_CLUSTER_HOURLY_COUNTS,
            id="count",
        ),
    ],
)
def test_batch_replay_after_crash_is_idempotent(
    spark, odd_dir, run, job, table, statement
):
    crash_and_resume(
        partial(job, spark, run.source, run.model, run.target), run.checkpoint
    )
    assert_matches_sql(STREAM_TABLES[table](spark, run.target), odd_dir, statement)


def test_multi_file_archive_is_streamed_in_place(spark, odd_dir, tmp_path):
    for name in ("pickup_messages", "pickup_centers"):
        read_table(spark, odd_dir, name).repartition(3).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert_matches_sql(
        streams.pickup_stream_restart(spark, str(tmp_path)),
        odd_dir,
        streams_sql.PICKUP_STREAM_RESTART,
    )


def test_stream_ingests_new_files_until_stopped(spark, odd_dir, run):
    source = BatchedParquetSource(run.source.folder)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            pickups.append_pickups,
            spark,
            source,
            run.model,
            run.target,
            run.checkpoint,
            StopCondition.STOPPED,
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            initial_count = pickups.pickup_log(run.target).read(spark).count()
            source.deliver(read_table(spark, odd_dir, "pickup_messages"))
            # The first call may return based on a directory listing that started before the new files arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
        future.result()
    assert pickups.pickup_log(run.target).read(spark).count() == 2 * initial_count > 0


def test_stream_recovers_from_task_failures(spark, odd_dir, run):
    @udf("boolean")
    def fail_first_attempt(_offset):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a made-up loss of the executor")
        return True

    flaky_source = SimpleNamespace(
        stream=lambda spark: run.source.stream(spark).filter(
            fail_first_attempt("msg_offset")
        )
    )
    pickups.upsert_pickups(spark, flaky_source, run.model, run.target, run.checkpoint)
    assert_matches_sql(
        pickups.pickup_table(run.target).read(spark),
        odd_dir,
        streams_sql.PICKUP_STREAM_RESTART,
    )


def test_each_message_is_decoded_or_quarantined_exactly_once(spark, run):
    crash_and_resume(
        partial(pickups.sort_messages, spark, run.source, run.target), run.checkpoint
    )
    valid_df = pickups.decoded_messages(run.target).read(spark)
    invalid_df = pickups.quarantine(run.target).read(spark)
    payloads = {
        (row["shard"], row["msg_offset"]): row["payload"]
        for row in TABLES["pickup_messages"]
    }
    assert_same_rows(
        valid_df.select("shard", "msg_offset").union(
            invalid_df.select("shard", "msg_offset")
        ),
        payloads,
    )
    assert all(
        row["payload"] == payloads[row["shard"], row["msg_offset"]]
        for row in records(invalid_df)
    )


def test_batch_size_limits_messages_per_batch(spark, run):
    pickups.sort_messages(
        spark, run.source, run.target, run.checkpoint, StopCondition.FIRST_BATCH
    )
    row_count = sum(
        table(run.target).read(spark).count()
        for table in (pickups.decoded_messages, pickups.quarantine)
    )
    assert 100 < row_count <= 150
    with pytest.raises(ValueError, match="does not fit"):
        BatchedParquetSource("anywhere", batch_size=10, file_size=11)


def test_oversized_file_is_rejected_until_file_size_is_increased(spark, run):
    with pytest.raises(StreamingQueryException, match="has more than 49 rows"):
        pickups.sort_messages(
            spark,
            BatchedParquetSource(run.source.folder, 1000, file_size=49),
            run.target,
            run.checkpoint,
        )
    assert pickups.decoded_messages(run.target).read(spark).isEmpty()
    pickups.sort_messages(
        spark,
        BatchedParquetSource(run.source.folder, 1000, file_size=50),
        run.target,
        run.checkpoint,
    )
    row_count = sum(
        table(run.target).read(spark).count()
        for table in (pickups.decoded_messages, pickups.quarantine)
    )
    assert row_count == len(TABLES["pickup_messages"])


def test_ordered_delivery_is_consumed_oldest_first(spark, odd_dir, run, tmp_path):
    source = BatchedParquetSource(f"{tmp_path}/ordered", batch_size=60, file_size=20)
    source.deliver_in_order(
        read_table(spark, odd_dir, "pickup_messages").repartition(4)
    )
    pickups.sort_messages(
        spark, source, run.target, run.checkpoint, StopCondition.FIRST_BATCH
    )
    output_dfs = (
        table(run.target).read(spark)
        for table in (pickups.decoded_messages, pickups.quarantine)
    )
    arrival_keys = sorted(
        tuple(map(row.get, ARRIVAL_ORDER)) for row in TABLES["pickup_messages"]
    )
    assert_same_rows(
        [row for df in output_dfs for row in records(df.select(*ARRIVAL_ORDER))],
        arrival_keys[:60],
    )


def test_compaction_limits_file_count_across_many_batches(spark, odd_dir):
    result_df = streams.pickup_table_compaction(spark, odd_dir, batches=24)
    assert_matches_sql(result_df, odd_dir, streams_sql.PICKUP_STREAM_JOB)
    ((batch_count, peak_files),) = (
        result_df.select("batches", "peak_files").distinct().collect()
    )
    assert (
        batch_count >= 24
        and peak_files == 9
        and len(result_df.inputFiles()) == batch_count // 8 + batch_count % 8
    )


def test_console_preview_prints_twenty_pickups_per_day(spark, odd_dir, capsys):
    preview = records(streams.stream_console_preview(spark, odd_dir))
    stdout_lines = capsys.readouterr().out.splitlines()
    enriched = run_sql(
        odd_dir,
        f"SELECT msg_ts::DATE, dt, lat, lon, cid FROM {shared_sql.ENRICHED_MESSAGES}",
    )
    days = sorted({row[0] for row in enriched})
    assert [(row["batch_no"], row["pos"]) for row in preview] == list(
        product(range(len(days)), range(1, 21))
    )
    assert all(
        (days[row["batch_no"]], row["dt"], row["lat"], row["lon"], row["cid"])
        in enriched
        for row in preview
    )
    header = "_id | dt | lat | lon | base | cid | clat | clon"
    first_lines = [row["line"] for row in preview[:20]]
    assert stdout_lines[:24] == [
        "Batch 0",
        header,
        *first_lines,
        "(further rows are not shown)",
        "Batch 1",
    ]


def test_late_arriving_offset_is_not_reported_as_gap(spark, odd_dir, run, monkeypatch):
    monkeypatch.setattr(offsets, "_BLOCK_BITS", 7)
    crash_and_resume(
        partial(offsets.track_offsets, spark, run.source, run.target), run.checkpoint
    )
    assert_matches_sql(
        offsets.offset_gaps(spark, run.target), odd_dir, streams_sql.STREAM_OFFSET_GAPS
    )


def test_detects_offset_gaps_at_word_and_block_boundaries(spark, tmp_path):
    seen = [-65, -1, 0, 1, 62, 63, 64, 66, 127, 129, 2**20 - 1, 2**20, 2**40]
    rows = [{"shard": 0, "msg_offset": offset} for offset in seen * 2] + [
        {"shard": 1, "msg_offset": 5}
    ]
    gaps_df = streams.stream_offset_gaps(
        spark, write_parquet_tables(tmp_path, {"pickup_messages": rows})
    )
    assert_same_rows(
        gaps_df,
        [
            (0, low + 1, high - 1, high - low - 1)
            for low, high in pairwise(seen)
            if high > low + 1
        ],
    )


def test_route_totals_do_not_double_count_flights_after_restart(
    spark, odd_dir, tmp_path
):
    source = BatchedParquetSource(f"{tmp_path}/inbox", 800, 800, schemas.FLIGHT)
    target = f"{tmp_path}/target"
    source.deliver(read_table(spark, odd_dir, "flights"))
    crash_and_resume(
        partial(deliveries.track_route_delays, spark, source, target),
        f"{tmp_path}/checkpoint",
    )
    assert_matches_sql(
        deliveries.route_delays(target).read(spark),
        odd_dir,
        streams_sql.STREAM_ROUTE_DELAYS,
    )


def test_fire_files_are_ingested_incrementally_exactly_once(spark, odd_dir, tmp_path):
    model_dir = f"{tmp_path}/model"
    target = f"{tmp_path}/target"
    Centers.from_table(read_table(spark, odd_dir, "fire_centers")).save(
        spark, model_dir
    )
    for names in (["1.csv", "2.csv"], ["3.csv", "4.csv"], []):
        input_dir = write_text_files(
            tmp_path / "in",
            [row for row in TABLES["fire_lines"] if row["file_name"] in names],
        )
        deliveries.watch_fires(
            spark, input_dir, model_dir, target, f"{tmp_path}/checkpoint"
        )
    assert_matches_sql(
        deliveries.fire_totals(target).read(spark),
        odd_dir,
        streams_sql.STREAM_FIRE_FILE_ARRIVALS,
    )
    bad_lines_sql = (
        f"SELECT file_name, line_no FROM {shared_sql.FIRE_LINES} WHERE status = 'bad'"
    )
    assert_matches_sql(
        deliveries.line_quarantine(target).read(spark), odd_dir, bad_lines_sql
    )


@pytest.mark.parametrize("batch_size", [100, 250])
@pytest.mark.parametrize(
    "deliver", [BatchedParquetSource.deliver, BatchedParquetSource.deliver_in_order]
)
def test_live_demand_counts_all_messages_in_shuffled_archive(
    spark, odd_dir, run, tmp_path, deliver, batch_size
):
    read_table(spark, odd_dir, "pickup_messages").repartition(4).write.parquet(
        f"{tmp_path}/archive"
    )
    source = BatchedParquetSource(f"{tmp_path}/delivered", batch_size, file_size=50)
    deliver(source, spark.read.parquet(f"{tmp_path}/archive"))
    crash_and_resume(
        partial(demand.count_live_demand, spark, source, run.model, run.target),
        run.checkpoint,
    )
    assert_matches_sql(
        demand.live_demand(spark, run.target),
        odd_dir,
        streams_sql.STREAM_LIVE_CLUSTER_DEMAND,
    )
    lags = run_sql(odd_dir, f"SELECT msg_ts - dt FROM {shared_sql.VALID_MESSAGES}")
    assert demand.count_stale_messages(spark, run.target) == sum(
        abs(lag) > timedelta(minutes=10) for (lag,) in lags
    )


def test_backfill_is_idempotent(spark, odd_dir, run, tmp_path):
    messages_df = read_table(spark, odd_dir, "pickup_messages")
    is_archived = day("msg_ts") < 8
    messages_df.filter(is_archived).write.parquet(f"{tmp_path}/archive")
    pickups.upsert_messages(
        messages_df.filter(~is_archived),
        Centers.load(spark, run.model),
        run.target,
        str(tmp_path),
        False,
    )
    snapshots = []
    for _ in range(2):
        reports = pickups.backfill_pickups(
            spark, f"{tmp_path}/archive", run.model, run.target, str(tmp_path)
        )
        snapshots.append(pickups.pickup_table(run.target).read(spark))
    assert_same_rows(*snapshots)
    assert_matches_sql(snapshots[-1], odd_dir, streams_sql.PICKUP_STORE_BACKFILL)
    assert (
        reports["message_counts"].groupBy().sum("count").first()[0]
        == messages_df.filter(is_archived).count()
    )


def test_stream_does_not_start_without_saved_model(spark, run, tmp_path):
    with pytest.raises(FileNotFoundError, match="no saved cluster model"):
        pickups.append_pickups(
            spark, run.source, f"{tmp_path}/nothing", run.target, run.checkpoint
        )
    assert not Path(run.checkpoint).exists()


def test_stream_scores_with_trained_centers(spark, odd_dir):
    rows_by_kind = brute_force.group_rows_by(
        records(streams.pickup_train_then_stream(spark, odd_dir)), "kind"
    )
    centers = brute_force.extract_centers(rows_by_kind["center"])
    assert len(centers) == 20 and brute_force.has_converged(
        brute_force.extract_points(TABLES["pickups"]), centers
    )
    valid_rows = run_sql(
        odd_dir,
        f"SELECT 'message', shard, msg_offset, lat, lon FROM {shared_sql.VALID_MESSAGES}",
    )
    assignments = [
        (row, brute_force.find_nearest_center(row[-2:], centers)) for row in valid_rows
    ]
    assert_same_rows(
        rows_by_kind["message"], [(row, cid, centers[cid]) for row, cid in assignments]
    )


def test_delay_scoring_keeps_prediction_for_latest_record_per_flight(spark, odd_dir):
    result_df = streams.stream_delay_scoring(spark, odd_dir)
    latest_records_sql = f"""
        SELECT _id, crsdeptime, depdelay FROM {shared_sql.VALID_FLIGHT_LINES}
        WHERE COLUMNS(* EXCLUDE (depdelay, arrdelay)) IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY _id ORDER BY file_name DESC, line_no DESC) = 1"""
    assert_matches_sql(result_df, odd_dir, latest_records_sql)
    assert (
        brute_force.roc_area(
            (row.depdelay >= 40, row.score) for row in result_df.dropna().collect()
        )
        > 0.75
    )


def test_online_centers_match_exponentially_weighted_batch_means(spark, run):
    config = online_centers.LearningConfig(start_weight=10, half_life=200, reach=0.5)
    job = partial(
        online_centers.follow_demand,
        spark,
        run.source,
        run.model,
        run.target,
        learning=config,
    )
    crash_and_resume(job, run.checkpoint)
    centers = dict(DEPLOYED_CENTERS)
    weights = dict.fromkeys(DEPLOYED_CENTERS, 10.0)
    for batch_log in sorted(Path(run.checkpoint, "sources", "0").glob("[0-9]")):
        files = [
            json.loads(line)["path"] for line in batch_log.read_text().splitlines()[1:]
        ]
        points = brute_force.extract_points(
            records(decode_messages(spark.read.parquet(*files)))
        )
        for cid, cluster_points in brute_force.assign_points_to_centers(
            points, centers
        ).items():
            inliers = [
                point
                for point in cluster_points
                if brute_force.squared_distance(point, centers[cid]) <= 0.25
            ]
            decayed_weight = weights[cid] * 0.5 ** (len(points) / 200)
            weights[cid] = decayed_weight + len(inliers)
            centers[cid] = tuple(
                (decayed_weight * old + sum(new)) / weights[cid]
                for old, *new in zip(centers[cid], *inliers)
            )
    assert centers != DEPLOYED_CENTERS
    assert_same_rows(Centers.load(spark, f"{run.target}/model").rows, centers.items())


def test_online_centers_count_all_valid_messages_regardless_of_partitioning(
    spark, odd_dir, tmp_path
):
    for name in ("pickup_messages", "pickup_centers"):
        read_table(spark, odd_dir, name).repartition(3).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    rows = streams.stream_online_centers(spark, odd_dir).collect()
    assert_same_rows(streams.stream_online_centers(spark, str(tmp_path)), rows)
    assert sorted(row.cid for row in rows) == sorted(DEPLOYED_CENTERS)
    assert sum(row.pickups + row.strays for row in rows) == len(
        run_sql(odd_dir, f"FROM {shared_sql.VALID_MESSAGES}")
    )
    assert all((row.moved > 0) == (row.pickups > 0) for row in rows)


def test_kafka_source_starts_at_latest_offsets_and_tolerates_data_loss():
    options = KafkaSource("broker:9092", "pickups").options()
    assert (options["startingOffsets"], options["failOnDataLoss"]) == (
        "latest",
        "false",
    )
    assert options["maxOffsetsPerTrigger"] == "1000"


def test_hbase_store_batches_puts_and_keeps_latest_by_arrival_order(monkeypatch):
    client, stored_rows = MagicMock(), {}
    monkeypatch.setitem(sys.modules, "happybase", client)
    table = client.Connection().table()
    table.rows.side_effect = lambda keys, columns: [
        (key, stored_rows[key]) for key in keys if key in stored_rows
    ]
    table.batch.return_value.__enter__.return_value.put.side_effect = (
        stored_rows.__setitem__
    )

    def make_cell(key: int, value: str, shard: int, offset: int) -> dict:
        arrival = {"arrival_micros": 7, "shard": shard, "msg_offset": offset}
        return {"key": str(key), "cell": "cf:dt", "value": value, **arrival}

    store = external_store.HBaseStore("gateway", "pickups")
    store.put([make_cell(key, "first", 1, 10) for key in range(1500)])
    store.put(
        [
            make_cell(0, "earlier", 1, 9),
            make_cell(1, "later", 2, -5),
            make_cell(2, "last", 1, 256),
            make_cell(2, "later", 1, 11),
        ]
    )
    store.close()
    assert [stored_rows[key][b"cf:dt"] for key in (b"0", b"1", b"2")] == [
        b"first",
        b"later",
        b"last",
    ]
    assert (
        len(stored_rows) == 1500
        and table.rows.call_count == table.batch.call_count == 3
    )
    client.Connection().close.assert_called_once()
