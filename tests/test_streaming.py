import os
import shutil

import pytest

from demandcast import streaming
from demandcast.plans import evaluation_sql, feed_sql, loading_sql, moving_average_sql
from demandcast.session import scratch_path
from demandcast.sources import TableStore
from tests.compare import assert_same_rows
from tests.conftest import TABLES

CASES = [
    ("stream_feed_ingest", "sales_feed", feed_sql.STREAM_FEED_INGEST_SQL),
    ("stream_merge_sales_feed", "sales_feed", feed_sql.MERGE_SALES_FEED_SQL),
    ("stream_sales_dedup", "store_sales", loading_sql.DEDUPE_SALES_HISTORY_SQL),
    ("stream_weekday_weights", "store_traffic", moving_average_sql.STORE_WEEKDAY_WEIGHTS_SQL),
    ("stream_trailing_means", "store_sales", moving_average_sql.TRAILING_MEANS_SQL),
    ("stream_submission_scores", "submitted_forecasts", evaluation_sql.COMPARE_FORECAST_RUNS_SQL),
]


@pytest.mark.parametrize("name,streamed,query", CASES, ids=[c[0] for c in CASES])
def test_single_pass_matches_batch(spark, sf001, name, streamed, query):
    assert_same_rows(getattr(streaming, name)(spark, sf001), sf001, query)


@pytest.fixture()
def split_data(spark, sf001, tmp_path):
    """A copy of the small tables where each streamed table is a folder of shuffled part files."""
    folder = tmp_path / "data"
    folder.mkdir()
    for t in TABLES:
        shutil.copy(os.path.join(sf001, f"{t}.parquet"), folder / f"{t}.parquet")
    return str(folder)


def _split(spark, data_dir, table, parts):
    """Rewrite one table as ``parts`` shuffled files and hold the last one back."""
    source = os.path.join(data_dir, f"{table}.parquet")
    staged = source + ".staged"
    spark.read.parquet(source).repartition(parts).write.parquet(staged)
    os.remove(source)
    os.mkdir(source)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    for f in files[:-1]:
        shutil.copy(os.path.join(staged, f), os.path.join(source, f))
    return os.path.join(staged, files[-1]), os.path.join(source, files[-1])


@pytest.mark.parametrize("name,streamed,query", CASES, ids=[c[0] for c in CASES])
def test_batches_and_restart_match_batch(spark, sf001, split_data, name, streamed, query):
    held_back, target = _split(spark, split_data, streamed, 3)
    store = TableStore.fresh(spark, "streamtest")
    checkpoint = scratch_path(spark, f"test-{name}")
    job = getattr(streaming, name)
    job(spark, split_data, store=store, checkpoint=checkpoint, max_files_per_trigger=1)
    shutil.copy(held_back, target)
    final = job(spark, split_data, store=store, checkpoint=checkpoint, max_files_per_trigger=1)
    assert_same_rows(final, sf001, query)


def test_seen_ids_are_stored_and_a_replayed_batch_passes_again(spark, sf001, split_data):
    """The ids seen so far are files, not state in memory; a batch whose commit was lost runs again."""
    _split(spark, split_data, "store_sales", 3)
    store, checkpoint = TableStore.fresh(spark, "streamtest"), scratch_path(spark, "test-seen-ids")
    folder = checkpoint.removeprefix("file:")
    run = lambda: streaming.stream_sales_dedup(spark, split_data, store=store, checkpoint=checkpoint, max_files_per_trigger=1)
    rows = run().count()
    assert not os.path.exists(f"{folder}/state")
    for name in ("1", ".1.crc"):
        os.remove(f"{folder}/commits/{name}")
    again = run()
    assert again.count() == again.select("id").distinct().count() == rows
    seen = spark.read.parquet(f"{folder}/seen-ids")
    assert seen.select("seen_id").distinct().count() == rows
