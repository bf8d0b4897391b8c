"""Tests that streaming jobs match batch results regardless of micro-batch boundaries or crashes."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_same, create_df, run_sql, collect_sorted_tuples
from wakemap.queries import sql
from wakemap.queries.traffic import TrafficDataset
from wakemap.sources.dataset import read_report_stream
from wakemap.streaming import jobs, sinks
from wakemap.streaming.sinks import CounterTable, UpsertTable


@pytest.fixture
def deliver(tiny_folder, tmp_path):
    """Return a function that writes one of three random splits of the reports to the stream's input directory."""
    table = pq.read_table(f"{tiny_folder}/position_reports.parquet")
    splits = np.array_split(np.random.default_rng(11).permutation(table.num_rows), 3)
    (tmp_path / "inbox").mkdir()

    def write_split(split_index: int) -> None:
        pq.write_table(table.take(splits[split_index]), tmp_path / "arriving.parquet")
        (tmp_path / "arriving.parquet").rename(
            tmp_path / "inbox" / f"{split_index}.parquet"
        )

    return write_split


def job(spark, folder: str, root: Path, statement: str) -> jobs.StreamingJob:
    dataset = TrafficDataset(spark, folder)
    stream_df = read_report_stream(spark, str(root / "inbox"), maxFilesPerTrigger=1)
    if statement == "label_traffic":
        classified_df = TrafficDataset(spark, folder, windows=1).commercial
        return jobs.label_traffic(
            stream_df, dataset.study, classified_df, str(root / "job")
        )
    job_factories = {
        "clean_pings": jobs.ingest,
        "ingest_funnel": jobs.funnel,
        "cell_metrics": jobs.grid_cells,
        "hourly_fleet": jobs.hourly_fleet,
    }
    return job_factories[statement](stream_df, dataset.study, str(root / "job"))


def test_running_job_processes_files_as_they_arrive(
    spark, tiny_folder, tmp_path, deliver
):
    funnel_job = job(spark, tiny_folder, tmp_path, "ingest_funnel")
    assert funnel_job.read().isEmpty()
    query = funnel_job.start(every="100 milliseconds")
    try:
        for split_index in range(3):
            deliver(split_index)
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same(funnel_job.read(), run_sql(tiny_folder, sql.statement("ingest_funnel")))


def test_replay_of_written_but_uncommitted_batch_is_idempotent(
    spark, tiny_folder, tmp_path, deliver, monkeypatch
):
    for split_index in range(3):
        deliver(split_index)
    original_upsert = UpsertTable.upsert

    def upsert_and_crash(table, updates_df, batch_id):
        original_upsert(table, updates_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("crash")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", upsert_and_crash)
        job(spark, tiny_folder, tmp_path, "hourly_fleet").catch_up()
    result_df = job(spark, tiny_folder, tmp_path, "hourly_fleet").catch_up()
    assert_same(result_df, run_sql(tiny_folder, sql.statement("hourly_fleet")))


@pytest.mark.parametrize("statement", ["ingest_funnel", "cell_metrics", "hourly_fleet"])
def test_micro_batch_is_read_once_without_stateful_operators(
    spark, tiny_folder, tmp_path, deliver, statement
):
    deliver(0)
    query = (
        job(spark, tiny_folder, tmp_path, statement)
        .writer.trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    (progress,) = query.recentProgress
    assert (
        progress.numInputRows
        == pq.read_metadata(tmp_path / "inbox" / "0.parquet").num_rows
    )
    assert not progress.stateOperators


def test_sinks_compact_segments_and_delete_obsolete_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "MERGE_WIDTH", 2)
    batches = [
        create_df(spark, [(batch_id % 3, batch_id)], "key int, value bigint")
        for batch_id in range(6)
    ]
    upsert_table = UpsertTable(
        spark, str(tmp_path / "latest"), batches[0].schema, ["key"]
    )
    counter_table = CounterTable(
        spark, str(tmp_path / "sums"), batches[0].schema, ["value"]
    )
    for batch_id in (0, 1, 2, 2, 3, 4, 4, 5):
        upsert_table.upsert(batches[batch_id], batch_id)
        counter_table.add(batches[batch_id], batch_id)
    assert (
        collect_sorted_tuples(upsert_table.read()),
        collect_sorted_tuples(counter_table.read()),
    ) == ([(0, 3), (1, 4), (2, 5)], [(0, 3), (1, 5), (2, 7)])
    assert [segment[:2] for segment in counter_table.segments()] == [
        (0, 3),
        (4, 4),
        (5, 5),
    ]
    assert not list(tmp_path.glob("*/0-0-*"))
