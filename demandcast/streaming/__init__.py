"""Structured Streaming versions of the ingest, merge and scoring jobs.

Every stream keeps a checkpoint under the session's ``spark.checkpoint.dir``; its state (seen
ids, seen lines, running aggregates) lives in the checkpointed state store.  Sinks are written
with ``foreachBatch`` as loads named after the checkpoint and the batch id, so a batch that is
replayed after a failure overwrites its own load instead of appending twice: each input row
reaches the stored tables exactly once whatever the batching, order or restarts.
"""

from demandcast.streaming.jobs import (stream_feed_ingest, stream_feed_quality, stream_merge_sales_feed,
                                       stream_sales_dedup, stream_submission_scores, stream_trailing_means,
                                       stream_weekday_weights)

__all__ = ["stream_feed_ingest", "stream_feed_quality", "stream_merge_sales_feed", "stream_sales_dedup",
           "stream_submission_scores", "stream_trailing_means", "stream_weekday_weights"]
