"""Exact top-k inner product search with vector-approximation files (Weber, Schek and Blott, 1998).

Vectors are stored in shards. Each shard quantizes every dimension into roughly equal-frequency cells and
approximates a vector by its cell indices. Scanning these gives a lower and an upper bound on each score.
Candidates are then scored exactly, in descending order of upper bound, until no remaining one can reach the top k.

A task processes one shard and one query block at a time and returns k rows per query, so neither side is
broadcast and duplicate vectors do not inflate the output. Shards and blocks are capped by both component
count and row count, so task memory is independent of the number of dimensions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    row_number,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from duebook.functions.columns import ColumnOrName, as_column
from duebook.llm.frames import add_package_to_worker_path, staged

_SHARD_SCHEMA = (
    "bits int, item_bytes int, ids binary, marks binary, cells binary, vectors binary"
)
_RESULT_SCHEMA = "query_id long, query_hash long, vec_id long, score long"
_QUERIES_PER_SCAN = 128
_READ_BATCH_SIZE = 16
# Maximum components per shard or query block (32 MB as doubles), unless a single vector exceeds it.
_MAX_COMPONENTS = 1 << 22
# Scores fit in 64 bits for vectors whose squared norm is below this limit.
_MAX_SQUARED_NORM = 9.2e18
# Bounds are computed as doubles and widened by this relative tolerance to cover rounding error.
_TOLERANCE = 1e-9


def to_fixed_point(vector: ColumnOrName, scale: int = 256) -> Column:
    """Convert each component to ``floor(scale * x)``, or to null if it is null, non-finite or overflows 64 bits."""

    def convert(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(as_column(vector), convert)


def build_approximation_file(
    vectors: DataFrame, *, bits: int = 6, shard_rows: int = 8192
) -> DataFrame:
    """Index each ``vec_id`` and integer ``vector`` at ``bits`` per dimension, returning one persistable row per shard.

    Rows are dropped if the id, the vector or any component is null, or if the norm is large enough for scores
    to overflow 64 bits. Duplicate rows are kept. No shuffle or sampling is required.
    """
    if not 1 <= bits <= 8 or shard_rows < 1:
        raise ValueError("a cell number has 1 to 8 bits, and a shard must hold a row")

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_into_shards(batches, shard_rows):
            yield _Shard.of(
                rows["vec_id"].to_numpy(), _to_padded_matrix(rows["vector"]), bits
            ).to_row()

    add_package_to_worker_path(vectors.sparkSession)
    return staged(
        _filter_valid_vectors(vectors).mapInArrow(build_shards, _SHARD_SCHEMA)
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    *,
    k: int = 5,
    exclude_own: bool = True,
    block_rows: int = 8192,
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors in ``index`` for each query, breaking ties by the smaller id.

    ``queries`` has the same schema and validity rules as the input of :func:`build_approximation_file`. The
    result has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. With ``exclude_own``, rows with the
    query's id are excluded. Queries are deduplicated, but distinct vectors that share an id are ranked
    separately. Shorter vectors are zero-padded. The result is empty if either input is empty.
    """
    if k < 1 or block_rows < 1:
        raise ValueError("k must be positive, and a block must hold a row")
    distinct_queries = staged(
        _filter_valid_vectors(queries)
        .distinct()
        .withColumn("query_hash", xxhash64("vec_id", "vector"))
    )
    block_fraction = greatest(size("vector") / _MAX_COMPONENTS, lit(1 / block_rows))
    block_count = distinct_queries.agg(ceil(F.sum(block_fraction))).first()[0] or 1
    shard_bucket_count = index.count() or 1
    blocks = distinct_queries.groupBy(
        pmod("query_hash", lit(block_count)).alias("block")
    )
    blocks = blocks.agg(
        collect_list(struct("vec_id", "query_hash", "vector")).alias("queries")
    )
    shards = index.withColumn("lane", pmod(xxhash64("ids"), lit(shard_bucket_count)))

    # The scan is CPU-bound, so set the partition count explicitly to stop AQE from coalescing by data size.
    num_partitions = min(
        block_count * shard_bucket_count,
        int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    shards = shards.withColumn("block", _explode_range(block_count)).repartition(
        num_partitions, "block", "lane"
    )
    blocks = blocks.withColumn("lane", _explode_range(shard_bucket_count)).repartition(
        num_partitions, "block", "lane"
    )

    def scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                shard = _Shard.from_row(
                    batch.drop_columns("queries").slice(i, 1).to_pylist()[0]
                )
                block = batch["queries"][i].values
                batch_size = _max_rows_for_width(
                    shard.vectors.shape[1], _QUERIES_PER_SCAN
                )
                for start in range(0, len(block), batch_size):
                    yield shard.answer(block.slice(start, batch_size), k, exclude_own)

    add_package_to_worker_path(index.sparkSession)
    candidates = shards.join(blocks.hint("merge"), ["block", "lane"]).mapInArrow(
        scan_shards, _RESULT_SCHEMA
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        desc("score"), "vec_id"
    )
    ranked = candidates.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class _Shard:
    """An index shard. ``vectors[i, d]`` lies between ``marks[c, d]`` and ``marks[c + 1, d]`` for ``c = cells[i, d]``.

    Vectors and marks use the smallest integer dtype that fits, since each shard is replicated to every query block.
    """

    bits: int
    ids: np.ndarray
    marks: np.ndarray
    cells: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, bits: int) -> _Shard:
        bits = min(bits, len(vectors).bit_length())
        vectors = vectors.astype(np.min_scalar_type(-1 - np.abs(vectors).max()))
        marks = np.sort(vectors, axis=0)[
            np.linspace(0, len(vectors) - 1, 2**bits + 1).astype(int)
        ]
        cells = [
            np.searchsorted(edges, values)
            for edges, values in zip(marks[1:-1].T, vectors.T, strict=True)
        ]
        return cls(bits, ids, marks, np.column_stack(cells).astype(np.uint8), vectors)

    @classmethod
    def from_row(cls, row: dict) -> _Shard:
        ids = np.frombuffer(row["ids"], "<i8")
        marks, vectors = (
            np.frombuffer(row[name], f"<i{row['item_bytes']}")
            for name in ("marks", "vectors")
        )
        bits = np.unpackbits(
            np.frombuffer(row["cells"], np.uint8), count=vectors.size * row["bits"]
        )
        cells = np.packbits(
            bits.reshape(len(ids), -1, row["bits"]), axis=2, bitorder="little"
        )[:, :, 0]
        return cls(
            row["bits"],
            ids,
            marks.reshape(2 ** row["bits"] + 1, -1),
            cells,
            vectors.reshape(cells.shape),
        )

    def to_row(self) -> pa.RecordBatch:
        cells = np.packbits(
            np.unpackbits(
                self.cells[:, :, None], axis=2, count=self.bits, bitorder="little"
            )
        )
        item_bytes = self.vectors.itemsize
        marks, vectors = (
            values.astype(f"<i{item_bytes}").tobytes()
            for values in (self.marks, self.vectors)
        )
        sizes = {"bits": np.int32(self.bits), "item_bytes": np.int32(item_bytes)}
        data = {
            "ids": self.ids.astype("<i8").tobytes(),
            "marks": marks,
            "cells": cells.tobytes(),
            "vectors": vectors,
        }
        return pa.RecordBatch.from_pylist([sizes | data])

    def answer(
        self, queries: pa.StructArray, k: int, exclude_own: bool
    ) -> pa.RecordBatch:
        """Return the top ``k`` matches in this shard for each query."""
        query_ids, hashes = (
            queries.field(name).to_numpy() for name in ("vec_id", "query_hash")
        )
        vectors = _to_padded_matrix(queries.field("vector"), self.vectors.shape[1])
        lower, upper = self._bounds(vectors)
        if exclude_own:
            is_self_match = query_ids[:, None] == self.ids
            lower[is_self_match] = upper[is_self_match] = -np.inf
        kth = max(len(self.ids) - k, 0)
        thresholds = np.partition(lower, kth, axis=1)[:, kth]
        top_k = [
            self._refine(*args, k)
            for args in zip(vectors, upper, thresholds, strict=True)
        ]
        counts = [len(rows) for rows, _ in top_k]
        rows, scores = (np.concatenate(parts) for parts in zip(*top_k, strict=True))
        query_columns = {
            "query_id": np.repeat(query_ids, counts),
            "query_hash": np.repeat(hashes, counts),
        }
        return pa.record_batch(
            query_columns | {"vec_id": self.ids[rows], "score": scores}
        )

    @cached_property
    def _boxes(self) -> tuple[np.ndarray, np.ndarray]:
        """The centre and half-width of each vector's cell in every dimension."""
        low = self.marks[:-1].astype(float)
        high = self.marks[1:].astype(float)
        centre = (low + high) / 2
        half_width = (high - low) / 2 * (1 + _TOLERANCE) + _TOLERANCE * np.abs(centre)
        return np.take_along_axis(centre, self.cells, axis=0), np.take_along_axis(
            half_width, self.cells, axis=0
        )

    def _bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute lower and upper score bounds for each query-vector pair, using only the cells."""
        centre, half_width = self._boxes
        estimate = queries.astype(float) @ centre.T
        margin = np.abs(queries).astype(float) @ half_width.T
        return estimate - margin, estimate + margin

    def _refine(
        self, query: np.ndarray, upper: np.ndarray, threshold: float, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` row indices and exact scores. ``threshold`` is a lower bound on the k-th best score."""
        candidates = np.flatnonzero((upper >= threshold) & (upper > -np.inf))
        candidates = candidates[np.argsort(-upper[candidates])]
        rows = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        batch_size = _READ_BATCH_SIZE
        while len(candidates) and (len(rows) < k or upper[candidates[0]] >= scores[-1]):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 2 * batch_size
            rows = np.append(rows, batch)
            scores = np.append(scores, self.vectors[batch] @ query)
            top_k = np.lexsort((self.ids[rows], -scores))[:k]
            rows, scores = rows[top_k], scores[top_k]
        return rows, scores


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "CAST(vec_id AS long) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return typed.filter(col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))


def _rebatch_into_shards(
    batches: Iterable[pa.RecordBatch], shard_rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into shards, bucketed by vector length rounded up to a power of two to limit padding."""
    pending_by_width: dict[int, pa.RecordBatch] = {}
    for batch in batches:
        widths = 2 ** np.ceil(
            np.log2(batch["vector"].value_lengths().to_numpy().clip(min=1))
        ).astype(np.int64)
        for width in np.unique(widths).tolist():
            rows = pa.concat_batches(
                [
                    pending_by_width.get(width, batch[:0]),
                    batch.filter(pa.array(widths == width)),
                ]
            )
            shard_size = _max_rows_for_width(width, shard_rows)
            while len(rows) >= shard_size:
                yield rows[:shard_size]
                rows = rows[shard_size:]
            pending_by_width[width] = rows
    yield from filter(len, pending_by_width.values())


def _max_rows_for_width(width: int, row_limit: int) -> int:
    return min(row_limit, max(1, _MAX_COMPONENTS // width))


def _to_padded_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Stack vectors into a zero-padded matrix. Components past ``width`` are dropped, as they would multiply zeros."""
    vectors = pc.list_slice(vectors, 0, width) if width else vectors
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), width or max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _explode_range(count: int) -> Column:
    return explode(expr(f"sequence(0L, {count - 1}L)"))
