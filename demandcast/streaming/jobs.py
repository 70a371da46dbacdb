"""Streaming jobs; see the package docstring for the exactly-once scheme."""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast import schemas
from demandcast.functions.calendar import weekday
from demandcast.functions.feed_lines import FIELDS, parse_feed_lines
from demandcast.operators.feed import merge_by_id
from demandcast.operators.sales import distinct_sales, log_cells
from demandcast.operators.scoring import combined_scores, partial_sums, results_rows, with_error_terms
from demandcast.operators.trailing import mean_columns, trailing_means
from demandcast.operators.weights import weights_from_totals
from demandcast.plans.common import HISTORY_LAST, open_store, open_tables
from demandcast.session import scratch_path
from demandcast.sources import TableStore


def _tag(checkpoint: str) -> str:
    return hashlib.sha1(checkpoint.encode()).hexdigest()[:12]


def run_until_caught_up(stream: DataFrame, checkpoint: str, handler, output_mode: str = "append") -> None:
    """Process everything available now in micro-batches, then stop (restartable)."""
    query = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
             .foreachBatch(handler).trigger(availableNow=True).start())
    query.awaitTermination()


def _prepare(spark: SparkSession, store: TableStore | None, checkpoint: str | None, name: str):
    return open_store(spark, store), checkpoint or scratch_path(spark, name)


def stream_feed_ingest(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                       checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse delivery lines as they stream in; valid rows go once to ``feed_ingested`` and the
    sales table, invalid lines with their reason to ``feed_quarantine``.

    Lines are de-duplicated on (file_name, line_no) in checkpointed state, so a file delivered
    twice, or a line seen again after a restart, passes once.
    """
    store, checkpoint = _prepare(spark, store, checkpoint, "stream-feed-ingest")
    tag = _tag(checkpoint)
    lines = open_tables(spark, data_dir).stream("sales_feed", max_files_per_trigger)
    judged = parse_feed_lines(lines).dropDuplicates(["file_name", "line_no"])
    store.create("feed_ingested", T.StructType(
        [schemas.FEED["file_name"], schemas.FEED["line_no"], *schemas.SALES.fields]))
    store.create("sales", schemas.SALES)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        valid = batch.where(F.col("reason").isNull())
        load = f"{tag}-{batch_id}"
        store.append("feed_ingested", valid.select("file_name", "line_no", *FIELDS), load)
        store.append("sales", valid.select(*schemas.SALES_COLUMNS), load)
        store.append("feed_quarantine", batch.where(F.col("reason").isNotNull())
                     .select("file_name", "line_no", "line", "reason"), load)
        batch.unpersist()

    run_until_caught_up(judged, checkpoint, handle)
    return store.read("feed_ingested")


def stream_merge_sales_feed(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                            checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert delivery lines into the sales table as they stream in.

    The winning line per id (greatest file name, then line number) is kept in streaming state,
    so a line arriving before a lesser one still wins.  Each batch appends only its changed
    winners to ``feed_winners`` as one load named after the batch, and then swaps the sales
    table for the merge of the starting table and all winners.  Merging again is idempotent, so the table converges
    to the batch merge and a replayed batch changes nothing.  A second query quarantines
    invalid lines.
    """
    store, checkpoint = _prepare(spark, store, checkpoint, "stream-merge-feed")
    tag = _tag(checkpoint)
    tables = open_tables(spark, data_dir)
    base = tables.store_sales()
    judged = parse_feed_lines(tables.stream("sales_feed", max_files_per_trigger))
    values = [c for c in schemas.SALES_COLUMNS if c != "id"]
    winners = (judged.where(F.col("reason").isNull())
               .groupBy("id").agg(F.max(F.struct("file_name", "line_no", *values)).alias("_w"))
               .select("id", *[F.col(f"_w.{c}").alias(c) for c in ["file_name", "line_no", *values]]))
    store.create("feed_winners", T.StructType([schemas.SALES["id"], schemas.FEED["file_name"],
                                               schemas.FEED["line_no"],
                                               *[schemas.SALES[c] for c in values]]))

    def merge() -> None:
        store.replace("sales", merge_by_id(base, store.read("feed_winners")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.append("feed_winners", batch, f"{tag}-{batch_id}")
        merge()

    run_until_caught_up(winners, f"{checkpoint}/merge", handle, "update")
    if not store.exists("sales"):  # no batch came
        merge()

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        store.append("feed_quarantine", batch, f"{tag}-q-{batch_id}")

    invalid = (parse_feed_lines(tables.stream("sales_feed", max_files_per_trigger))
               .where(F.col("reason").isNotNull()).dropDuplicates(["file_name", "line_no"])
               .select("file_name", "line_no", "line", "reason"))
    run_until_caught_up(invalid, f"{checkpoint}/quarantine", quarantine)
    return store.read("sales")


def stream_sales_dedup(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                       checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Pass each sales id on once; the seen ids are stored in the checkpoint folder, so no row is
    dropped for lateness and a restart emits no id twice.

    A batch loses its own copies behind a shuffle and known ids in an anti join.  Both can spill to
    disk, so executors never hold all seen ids in memory.  A replayed batch looks only at the ids
    of batches before it.
    """
    store, checkpoint = _prepare(spark, store, checkpoint, "stream-sales-dedup")
    tag = _tag(checkpoint)
    rows = open_tables(spark, data_dir).stream("store_sales", max_files_per_trigger)
    seen_ids = f"{checkpoint}/seen-ids"
    store.create("sales_dedup", schemas.SALES)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = distinct_sales(batch.select(*schemas.SALES_COLUMNS))
        if batch_id > 0:
            seen = (batch.sparkSession.read.schema("seen_id bigint, batch_id bigint").parquet(seen_ids)
                    .where(F.col("batch_id") < batch_id))
            new = new.join(seen, F.col("id").eqNullSafe(F.col("seen_id")), "left_anti")
        load = store.append("sales_dedup", new, f"{tag}-{batch_id}")
        (store.read_load("sales_dedup", load).select(F.col("id").alias("seen_id"))
         .write.mode("append").parquet(f"{seen_ids}/batch_id={batch_id}"))

    run_until_caught_up(rows, checkpoint, handle)
    return store.read("sales_dedup")


def stream_weekday_weights(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                           checkpoint: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain store weekday weights from streaming traffic counts.

    Exact repeats are dropped in state (also across batches); totals per store and weekday are
    a running aggregate, and each batch recomputes the weights of the small totals table.
    """
    store, checkpoint = _prepare(spark, store, checkpoint, "stream-weekday-weights")
    traffic = open_tables(spark, data_dir).stream("store_traffic", max_files_per_trigger)
    totals = (traffic.dropDuplicates(["date", "store_nbr", "transactions"])
              .groupBy("store_nbr", weekday("date").alias("weekday"))
              .agg(F.sum(F.coalesce(F.col("transactions"), F.lit(0))).cast("bigint").alias("transactions_total")))

    store.create("weekday_weights", weights_from_totals(totals).schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.replace("weekday_weights", weights_from_totals(batch))

    run_until_caught_up(totals, checkpoint, handle, "complete")
    return store.read("weekday_weights")


def stream_trailing_means(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                          checkpoint: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the six trailing means current while sales rows stream in, late rows included.

    Each batch lands its rows once in ``sales_landing``; the means are then recomputed from the
    landed rows, because a late row may move the anchor day, the divisors or a cell's winner.
    The recomputation reads only the last 112 days before the anchor.
    """
    store, checkpoint = _prepare(spark, store, checkpoint, "stream-trailing-means")
    tag = _tag(checkpoint)
    rows = (open_tables(spark, data_dir).stream("store_sales", max_files_per_trigger)
            .where(F.col("date") <= F.lit(HISTORY_LAST)))
    store.create("sales_landing", schemas.SALES)
    store.create("trailing_means", T.StructType([schemas.SALES[c] for c in schemas.SERIES_KEY]
                                                + [T.StructField(c, T.DoubleType()) for c in mean_columns()]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.append("sales_landing", batch.select(*schemas.SALES_COLUMNS), f"{tag}-{batch_id}")
        store.replace("trailing_means", trailing_means(log_cells(store.read("sales_landing"))))

    run_until_caught_up(rows, checkpoint, handle)
    return store.read("trailing_means")


def stream_submission_scores(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                             checkpoint: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Score stored runs continuously as forecast rows stream in against static sales and
    catalog tables.

    The stream itself is stateless: each micro-batch joins only its own forecast ids to the
    sales (a semi join cuts the sales to those ids before they are de-duplicated), reduces its
    rows to additive per-run sums, and stores them as one load named after the batch.  The run
    scores are the sums over all loads, so a replayed batch overwrites its own load and no row
    counts twice; runs whose rows all miss the sales still appear with ``n_rows`` 0.
    """
    store, checkpoint = _prepare(spark, store, checkpoint, "stream-submission-scores")
    tag = _tag(checkpoint)
    tables = open_tables(spark, data_dir)
    sales, products = tables.store_sales(), tables.products()
    forecasts = tables.stream("submitted_forecasts", max_files_per_trigger)
    store.create("run_scores", T.StructType.fromDDL(
        "run_name string, n_rows bigint, n_invalid bigint, score double, score_valid double"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        matched = results_rows(batch, sales, products).select(
            "run_name", "unit_sales", "actual_unit_sales", "perishable", F.lit(True).alias("_matched"))
        runs = batch.select("run_name").distinct().select(
            "run_name", F.lit(None).cast("double").alias("unit_sales"),
            F.lit(None).cast("double").alias("actual_unit_sales"), F.lit(None).cast("int").alias("perishable"),
            F.lit(False).alias("_matched"))
        parts = (with_error_terms(matched.unionByName(runs))
                 .groupBy("run_name").agg(*partial_sums(F.col("_matched"))))
        store.append("run_score_parts", parts, f"{tag}-{batch_id}")
        batch.unpersist()
        store.replace("run_scores", store.read("run_score_parts").groupBy("run_name").agg(*combined_scores()))

    run_until_caught_up(forecasts, checkpoint, handle)
    return store.read("run_scores")


def stream_feed_quality(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                        checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Count valid and invalid lines of each delivery file while its lines stream in.

    Copies of a line (equal file name and number) are dropped in checkpointed state, whenever they
    come.  Each batch stores the counts of its new lines as one load named after the batch, and the
    view ``feed_quality`` sums the loads, so the counts are readable after every batch and a replayed
    batch counts nothing twice.  Files of header or empty lines only are listed with zeros.
    """
    store, checkpoint = _prepare(spark, store, checkpoint, "stream-feed-quality")
    tag = _tag(checkpoint)
    lines = open_tables(spark, data_dir).stream("sales_feed", max_files_per_trigger).dropDuplicates(["file_name", "line_no"])
    store.create("feed_quality_parts", T.StructType.fromDDL("file_name string, n_valid bigint, n_invalid bigint"))
    store.publish_view("feed_quality", f"""
        SELECT file_name, n_valid, n_invalid, try_divide(n_invalid, n_valid + n_invalid) AS invalid_share
        FROM (SELECT file_name, sum(n_valid) AS n_valid, sum(n_invalid) AS n_invalid
              FROM {store.qualified("feed_quality_parts")} GROUP BY file_name)""")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        judged = parse_feed_lines(batch).select("file_name", F.col("reason").isNull().cast("bigint").alias("valid"),
                                                F.col("reason").isNotNull().cast("bigint").alias("invalid"))
        zero = F.lit(0).cast("bigint")
        files = batch.select("file_name").distinct().select("file_name", zero.alias("valid"), zero.alias("invalid"))
        store.append("feed_quality_parts", judged.unionByName(files).groupBy("file_name").agg(
            F.sum("valid").alias("n_valid"), F.sum("invalid").alias("n_invalid")), f"{tag}-{batch_id}")
        batch.unpersist()

    run_until_caught_up(lines, checkpoint, handle)
    return store.read("feed_quality")
