"""Spread rows over shards by a consistent-hash ring with bounded loads.

Every shard owns many points on a ring of hash values, and a row belongs to the
next point clockwise of its own hash.  A shard takes rows only up to its
capacity; what does not fit continues clockwise to the next shard with room.
Loads are bounded exactly, while most rows stay where the ring alone puts them,
also after a shard is added.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

RING_POINTS = 64


def build_ring(n_shards: int, points: int = RING_POINTS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted ring positions and the shard owning each.  A shard's points do
    not depend on how many shards there are."""
    marks = sorted((int.from_bytes(hashlib.sha256(f"{shard}/{k}".encode()).digest()[:8], "big", signed=True), shard)
                   for shard in range(n_shards) for k in range(points))
    return np.array([m[0] for m in marks], dtype=np.int64), np.array([m[1] for m in marks])


def capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    """Rows that each shard may take: without slack equal shares that differ by
    one at most, else the mean raised by that fraction."""
    if slack:
        return [math.ceil(n_rows / n_shards * (1 + slack))] * n_shards
    return [n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)]


def place_arcs(counts: np.ndarray, owner: np.ndarray, room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Runs of rows that stay together, as ``(arc, first, last, shard, slot)``:
    rows ``first`` to ``last - 1`` of an arc fill the shard from ``slot`` on.

    Shards first take rows from their own arcs, in ring order; the rest of each
    arc then moves clockwise.  The work depends on the number of ring points."""
    room, filled, runs = list(room), [0] * len(room), []

    def put(arc: int, first: int, shard: int) -> int:
        last = min(int(counts[arc]), first + room[shard])
        if last > first:
            runs.append((arc, first, last, shard, filled[shard]))
            filled[shard] += last - first
            room[shard] -= last - first
        return last

    placed = [put(arc, 0, int(owner[arc])) for arc in range(len(owner))]
    ahead = list(range(1, len(owner) + 1))  # next point that may have room

    def next_with_room(point: int) -> int:
        passed = []
        while not room[owner[point % len(owner)]]:
            passed.append(point % len(owner))
            point += ahead[point % len(owner)] - point % len(owner)
        for k in passed:
            ahead[k] = k + (point - k) % len(owner)
        return point % len(owner)

    for arc, first in enumerate(placed):
        point = arc
        while first < counts[arc]:
            point = next_with_room(point)
            first = put(arc, first, int(owner[point]))
    return runs


def assign_shards(rows: DataFrame, key: Column, n_shards: int, slack: float = 0.0,
                  points: int = RING_POINTS) -> DataFrame:
    """Every row of ``rows`` as ``row`` with its ``shard`` and its ``slot``
    there, gapless from 0.

    Without ``slack`` the shards' row counts differ by one at most.  Rows with
    equal keys (null is a key) are told apart by their other columns and may
    fall on both sides of a full shard; equal rows are interchangeable.  Only
    the counts per ring point reach Spark's driver."""
    positions, owner = build_ring(n_shards, points)

    @F.arrow_udf(IntegerType())
    def arc_of(hashes: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(positions, hashes.to_numpy(zero_copy_only=False)) % len(positions), pa.int32())

    placed = rows.select(F.struct("*").alias("row"), F.xxhash64(key).alias("position"))
    placed = placed.withColumn("arc", arc_of("position"))
    counts = np.zeros(len(positions), dtype=np.int64)
    for arc, n in placed.groupBy("arc").count().collect():
        counts[arc] = n
    runs = place_arcs(counts, owner, capacities(int(counts.sum()), n_shards, slack))
    targets = rows.sparkSession.createDataFrame(
        runs, "run_arc int, first long, last long, shard int, first_slot long")
    order = F.row_number().over(Window.partitionBy("arc").orderBy("position", F.xxhash64("row")))
    ranked = placed.withColumn("rank", order - 1)
    # At most two runs per ring point on average: bounded by the ring.
    joined = ranked.join(F.broadcast(targets), (F.col("arc") == F.col("run_arc"))
                         & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last")))
    return joined.select("row", "shard", (F.col("first_slot") + F.col("rank") - F.col("first")).alias("slot"))
