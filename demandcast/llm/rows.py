"""Running a batch function over whole rows, without naming their columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def with_result(docs: DataFrame, text_col: str, judge: Callable[[pa.Array], Iterator[pa.StructArray]],
                result: str) -> DataFrame:
    """Return (row, result) for every row of ``docs``: its columns as one struct, and a verdict.

    ``judge`` takes the texts of a batch and yields verdicts for consecutive runs of them.  The
    struct keeps the row's columns apart from the verdict's, whatever they are called.
    """
    schema = StructType([StructField("row", docs.schema), StructField("result", StructType.fromDDL(result))])

    def judged(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows, begin = batch.column("row"), 0
        for verdicts in judge(rows.field(rows.type.get_field_index(text_col))):
            yield pa.RecordBatch.from_arrays([rows.slice(begin, len(verdicts)), verdicts], ["row", "result"])
            begin += len(verdicts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from judged(batch)
            # Python workers outlive their tasks, and memory that Arrow keeps for later would add up.
            del batch
            pa.default_memory_pool().release_unused()

    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")).mapInArrow(run, schema)
