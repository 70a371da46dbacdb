"""Near copies among embeddings: an exact range join over cells around pivots.

Vectors with equal labels are linked if their cosine reaches a limit, that is, if their unit vectors
are at most some distance r apart.  Each vector belongs to the cell of its nearest pivot.  Cells join
independently: a vector is also sent, as a visitor, to every other cell that could hold a vector
within r of it.  The triangle inequality rules the rest out.  A vector is nearer to its own pivot p
than to another one q; if it is further than r from the plane halfway between them, no vector beyond
that plane, and so none in q's cell, is within r of it.

Equal vectors are joined once, with their number as weight.  A cell with very many vectors is cut into
blocks that different tasks join, each with all of the cell's vectors and visitors.  Tasks hold one
block and stream the others past it.  They return a count for each vector and one link for each vector
that joins it to its component, never all pairs.  No vector is left out of any comparison that could
give a link, so dense groups cost comparisons that grow with the square of their size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.components import connected_components
from demandcast.llm.tables import corpus_table, stored
from demandcast.llm.vectors import is_finite, matrix_of, unit_rows

MIN_COSINE = 0.98
#: Vectors of a label for each of its cells, and the most pivots.
CELL_VECTORS = 2048
MAX_PIVOTS = 1024
#: Vectors of a cell that one task holds.
BLOCK_VECTORS = 16_384
CHUNK = 512
#: Room for rounding where a vector lies right at a bound.
SLACK = 1e-9


def choose_pivots(copies: DataFrame, min_cosine: float) -> list[np.ndarray]:
    """Up to MAX_PIVOTS vectors, picked by hash, of which no two are near copies.

    A second pivot inside a dense group would only send all of the group to both cells.
    """
    picked = copies.orderBy("key", "key2").limit(MAX_PIVOTS).select("vector").collect()
    pivots: list[np.ndarray] = []
    for row in picked:
        pivot = unit_rows(np.array([row.vector]))[0]
        if all(len(p) != len(pivot) or p @ pivot < min_cosine for p in pivots):
            pivots.append(pivot)
    return pivots


def _resized(pivots: list[np.ndarray], size: int) -> np.ndarray:
    """The pivots as reference points among vectors of ``size`` entries."""
    matrix = np.zeros((len(pivots), size))
    for i, pivot in enumerate(pivots):
        matrix[i, :min(size, len(pivot))] = pivot[:size]
    return matrix


def cells_within_reach(units: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """For each unit vector its own cell, and whether a vector within ``reach`` may lie in each cell."""
    # Half the squared distance, but for a constant of the vector; pivots may be shorter than 1.
    far = (pivots ** 2).sum(axis=1) / 2 - units @ pivots.T
    own = far.argmin(axis=1)
    size = (pivots ** 2).sum(axis=1)
    apart = np.sqrt(np.maximum(size[:, None] + size - 2 * pivots @ pivots.T, 0))
    beyond = far - far[np.arange(len(units)), own][:, None]
    return own, beyond <= reach * apart[own] + SLACK


class Block:
    """Part of a cell's vectors; counts their links and joins them into components."""

    def __init__(self, members: list[pa.RecordBatch], min_cosine: float):
        table = pa.Table.from_batches(members).combine_chunks()
        self.min_cosine = min_cosine
        self.ids = table["id"].to_numpy()
        self.keys = [table["key"].chunk(0), table["key2"].chunk(0)]
        self.units = unit_rows(matrix_of(table["vector"].chunk(0)))
        self.root = np.arange(len(self.ids))
        self.links = np.full(len(self.ids), -1)  # a vector meets itself, which is no link
        self.outer: list[tuple[np.ndarray, np.ndarray]] = []
        self.meet(self.units, table["weight"].to_numpy(), None)

    def meet(self, units: np.ndarray, weights: np.ndarray, ids: np.ndarray | None) -> None:
        """Compare all members with these vectors; ``ids`` is None for the members themselves."""
        for begin in range(0, len(units), CHUNK):
            near = self.units @ units[begin:begin + CHUNK].T >= self.min_cosine
            self.links += near @ weights[begin:begin + CHUNK]
            member, other = np.nonzero(near)
            first = np.full(near.shape[1], -1)
            first[other[::-1]] = member[::-1]
            self._join(member, first[other])
            if ids is not None:
                linked = np.flatnonzero(first >= 0)
                self.outer.append((ids[begin + linked], self.ids[first[linked]]))

    def _join(self, one: np.ndarray, other: np.ndarray) -> None:
        """Put each pair of members into one component."""
        while True:
            a, b = self.root[one], self.root[other]
            apart = a != b
            if not apart.any():
                return
            one, other, a, b = one[apart], other[apart], a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (self.root != self.root[self.root]).any():
                self.root = self.root[self.root]

    def result(self) -> Iterator[pa.RecordBatch]:
        names = ["id", "linked_id", "key", "key2", "n_links"]
        yield pa.RecordBatch.from_arrays([pa.array(self.ids), pa.array(self.ids[self.root]), *self.keys,
                                          pa.array(self.links)], names)
        for ids, linked in self.outer:
            if len(ids):
                none = pa.nulls(len(ids), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(linked), none, none, none], names)


def _joined_blocks(batches: Iterator[pa.RecordBatch], min_cosine: float) -> Iterator[pa.RecordBatch]:
    """Join blocks whose rows come together, members before visitors."""
    at, members, block = None, [], None
    for batch in batches:
        begin = 0
        runs = pc.run_end_encode(batch.column("block"))
        for name, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            part = batch.slice(begin, end - begin)
            begin = end
            if name != at:
                if members:
                    yield from (block or Block(members, min_cosine)).result()
                at, members, block = name, [], None
            own = len(part) - pc.sum(part.column("visits")).as_py()
            if own:
                members.append(part.slice(0, own))
            if own < len(part) and members:
                block = block or Block(members, min_cosine)
                visitors = part.slice(own)
                block.meet(unit_rows(matrix_of(visitors.column("vector"))),
                           visitors.column("weight").to_numpy(), visitors.column("id").to_numpy())
    if members:
        yield from (block or Block(members, min_cosine)).result()


def _placed(copies: DataFrame, min_cosine: float) -> DataFrame:
    """``copies`` with their own cell and all cells they must visit, by number."""
    sizes = copies.groupBy("label", F.size("vector").alias("size")).agg(
        F.ceil(F.count(F.lit(1)) / CELL_VECTORS).cast("int").alias("n_cells"))
    pivots = choose_pivots(copies, min_cosine)
    reach = float(np.sqrt(2 - 2 * min_cosine))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, cells = np.zeros(len(batch), np.int32), np.ones((len(batch), 1), bool)
            sizes, wanted = batch.column("size").to_numpy(), batch.column("n_cells").to_numpy()
            for size, n in {*zip(sizes.tolist(), wanted.tolist())}:
                rows = np.flatnonzero((sizes == size) & (wanted == n))
                points = _resized(pivots[:n], size)
                own[rows], near = cells_within_reach(unit_rows(matrix_of(batch.column("vector").take(pa.array(rows)))), points, reach)
                cells = np.pad(cells, ((0, 0), (0, max(0, near.shape[1] - cells.shape[1]))))
                cells[rows, :near.shape[1]] = near
            row, cell = np.nonzero(cells)
            ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(batch)))]).astype(np.int32)
            visited = pa.ListArray.from_arrays(pa.array(ends), pa.array(cell.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own), visited], [*batch.schema.names, "own", "cells"])

    rows = copies.withColumn("size", F.size("vector")).join(sizes, ["label", "size"])
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(place, f"{types}, own int, cells array<int>")


def linked_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", min_cosine: float = MIN_COSINE) -> DataFrame:
    """(id, n_links, component_id) for every row: how many others it is linked with, and the least
    id that can be reached by links.

    Only vectors with equal labels and equally many entries are compared.  A row links with nothing
    if its id, label or vector is null, or its vector is empty, zero or not finite.  Rows that repeat
    an id are vectors of their own, but their components are joined.
    """
    spark = vectors.sparkSession
    vector, label = F.col(f"`{vector_col}`"), F.col(f"`{label_col}`")
    usable = is_finite(vector) & F.exists(vector, lambda x: x != 0) & label.isNotNull() & F.col(f"`{id_col}`").isNotNull()
    rows = vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), label.alias("label"), vector.alias("vector"),
                          F.when(usable, F.xxhash64(label, vector)).alias("key"),
                          F.when(usable, F.xxhash64(vector, label)).alias("key2"))
    copies = stored(rows.where("key is not null").groupBy("key", "key2").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("weight"), F.first("label").alias("label"),
        F.first("vector").alias("vector")), "vectors")

    placed = stored(_placed(copies, min_cosine), "placed-vectors")
    cell = ["label", "size", "cell"]
    blocks = placed.groupBy("label", "size", F.col("own").alias("cell")).agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("n_blocks"))
    sent = (placed.withColumn("cell", F.explode("cells")).join(blocks, cell)
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
            .select("id", "weight", "key", "key2", "vector", F.to_json(F.struct(*cell, "part")).alias("block"),
                    ((F.col("cell") != F.col("own")) | (F.col("part") != F.pmod("key2", "n_blocks"))).cast("int").alias("visits")))
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = stored(sent.repartition(n_tasks, "block").sortWithinPartitions("block", "visits").mapInArrow(
        lambda batches: _joined_blocks(batches, min_cosine),
        "id long, linked_id long, key long, key2 long, n_links long"), "vector-links")

    components = connected_components(found.where("id != linked_id").select(F.col("id").alias("a"), F.col("linked_id").alias("b")))
    per_copy = (found.where("key is not null").join(components, F.col("id") == F.col("node"), "left")
                .select("key", "key2", "n_links", F.coalesce("root", "id").alias("component_id")))
    return rows.select("id", "key", "key2").join(per_copy, ["key", "key2"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies of every embedding, its component, and whether it stands for that component."""
    found = linked_vectors(corpus_table(spark, data_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
