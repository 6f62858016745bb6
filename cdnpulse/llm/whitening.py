"""Whiten vectors with Spark's distributed block matrices.

Every distinct vector counts once for the mean and the covariance.  The centred
rows are numbered into the blocks of a ``BlockMatrix``; the product of its
transpose with itself is the scatter matrix, whose eigenvectors a local solver
finds.  A second product, with the whitening matrix, projects the rows.

Vectors hold whole numbers (round real ones to a grid first), so that equal ones
are recognised and sums and squared distances are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdnpulse.llm.lineage import checkpointed

BLOCK_ROWS = 1024
#: Blocks whose products one task adds up.
BLOCKS_PER_TASK = 16
#: Share of the total variance below which a direction has none.
NO_VARIANCE = 1e-12


@dataclass
class Whitening:
    """``n`` distinct vectors with ``sums`` per dimension; ``matrix`` projects a
    centred vector; ``explained`` is each component's share of the variance."""

    n: int
    sums: np.ndarray
    matrix: np.ndarray
    explained: np.ndarray


def vector_totals(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number of rows of ``vector`` and their exact sum per dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                total = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1).sum(axis=0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(-1, len(total))), pa.array(np.append(batch.num_rows, total))], ["place", "total"])

    sums = vectors.select("vector").mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total")).collect()
    total = np.array([value for _, value in sorted(sums)], np.int64)
    return int(total[0]), total[1:]


def centred_blocks(vectors: DataFrame, n: int, sums: np.ndarray) -> tuple[DataFrame, int, int]:
    """``block, keys, deviations, centred`` from checkpointed rows ``key,
    vector``, with the number of rows and of blocks.

    Blocks are numbered without gaps through all partitions.  Each partition's
    last one is filled up with zeros, which change no product."""
    sizes = dict(vectors.groupBy(F.spark_partition_id().alias("part")).count().collect())
    rows = min(BLOCK_ROWS, max(sizes.values()))
    first, blocks = {}, 0
    for part in sorted(sizes):
        first[part], blocks = blocks, blocks - (-sizes[part] // rows)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = first.get(TaskContext.get().partitionId(), 0), None

        def out(part: pa.Table) -> pa.RecordBatch:
            values = part["vector"].combine_chunks().flatten().to_numpy().reshape(len(part), -1)
            off = n * values - sums
            if (np.square(off.astype(np.float64)).sum(axis=1) >= 2.0 ** 63).any():
                raise OverflowError("a squared distance from the mean does not fit into 64 bits")
            centred = np.zeros((rows, len(sums)))
            centred[:len(part)] = off / n
            keys = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part["key"].combine_chunks())
            return pa.RecordBatch.from_arrays([
                pa.array([block], pa.int32()), keys, pa.array([np.square(off).sum(axis=1)], pa.list_(pa.int64())),
                pa.array([centred.tobytes()])], ["block", "keys", "deviations", "centred"])

        for batch in batches:
            more = pa.Table.from_batches([batch])
            held = more if held is None else pa.concat_tables([held, more])
            while len(held) >= rows:
                yield out(held.slice(0, rows))
                held, block = held.slice(rows), block + 1
        if held is not None and len(held):
            yield out(held)

    key_type = vectors.schema["key"].dataType.simpleString()
    return vectors.select("key", "vector").mapInArrow(
        fill, f"block int, keys array<{key_type}>, deviations array<long>, centred binary"), rows, blocks


def block_matrix(blocks: DataFrame, rows: int, columns: int) -> BlockMatrix:
    def entry(row) -> tuple:
        return (row[0], 0), DenseMatrix(rows, columns, np.frombuffer(row[1]), isTransposed=True)

    return BlockMatrix(blocks.select("block", "centred").rdd.map(entry), rows, columns)


def gram(matrix: BlockMatrix, blocks: int) -> np.ndarray:
    """The small product of a tall matrix's transpose with itself.

    The product is a single block, so the rows are split for it: each task adds
    up ``BLOCKS_PER_TASK`` blocks.  Python's ``multiply`` has no such parameter,
    Spark's own method does."""
    splits = -(-blocks // BLOCKS_PER_TASK)
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def fit_whitening(distinct: DataFrame, components: int) -> Whitening:
    """Whitening of checkpointed rows ``key, vector``, which are distinct vectors
    of one length.  Directions without variance are no components."""
    n, sums = vector_totals(distinct)
    centred, rows, blocks = centred_blocks(distinct, n, sums)
    covariance = gram(block_matrix(centred, rows, len(sums)), blocks) / n
    values, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    values, directions = values[::-1], directions[:, ::-1]
    total = np.trace(covariance)
    used = np.flatnonzero(values > NO_VARIANCE * total)[:components]
    return Whitening(n, sums, directions[:, used] / np.sqrt(values[used]), values[used] / total if total else values[used])


def project(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """``key, deviation, whitened`` for every checkpointed row ``key, vector``:
    the sum of (n * x - sums)^2 and the whitened components."""
    centred, rows, _ = centred_blocks(vectors, fitted.n, fitted.sums)
    size = fitted.matrix.shape
    sc = vectors.sparkSession.sparkContext
    right = BlockMatrix(sc.parallelize([((0, 0), DenseMatrix(*size, fitted.matrix.ravel(order="F")))], 1), *size)
    product = block_matrix(centred, rows, size[0]).multiply(right)
    projected = product.blocks.map(lambda b: (b[0][0], bytearray(b[1].toArray().tobytes())))
    projected = vectors.sparkSession.createDataFrame(projected, "block int, projected binary")

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                keys, deviations = (batch.column(c).slice(k, 1).flatten() for c in (0, 1))
                values = np.frombuffer(batch.column(2)[k].as_buffer()).reshape(rows, -1)[:len(keys)]
                ends = pa.array(np.arange(len(keys) + 1) * size[1], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [keys, deviations, pa.ListArray.from_arrays(ends, pa.array(values.ravel()))], ["key", "deviation", "whitened"])

    key_type = vectors.schema["key"].dataType.simpleString()
    return centred.select("block", "keys", "deviations").join(projected, "block").select(
        "keys", "deviations", "projected").mapInArrow(unfold, f"key {key_type}, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame, n: int) -> float:
    """Largest absolute entry of the covariance of the distinct vectors' rows
    ``whitened``, of mean zero, minus the identity."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
                products = np.einsum("ni,nj->ij", rows, rows).ravel()
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(products))), pa.array(products)], ["cell", "value"])

    sums = whitened.select("whitened").mapInArrow(add, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect()
    covariance = np.array([value for _, value in sorted(sums)]) / n
    size = int(np.sqrt(len(covariance)))
    return float(np.abs(covariance.reshape(size, size) - np.eye(size)).max()) if size else 0.0


def whiten(rows: DataFrame, key: str, vector: str, components: int = 16) -> DataFrame:
    """``key, component, n, deviation, whitened, explained, identity_error`` for
    every row and component, numbered from 1 by falling variance.

    ``vector`` holds whole numbers.  Rows are projected one by one, repeated ones
    and those without a key included.  Left out are null and empty vectors, those
    with a null entry, and those whose length is not the most frequent one (the
    longest of several).  If all vectors are equal, there is no component and so
    no row.  Other columns are left out."""
    spark = rows.sparkSession
    usable = checkpointed(rows.select(F.col(key).alias("key"), F.col(vector).cast("array<long>").alias("vector"))
                          .where((F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull())))
    lengths = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    length = lengths.first()
    key_type = usable.schema["key"].dataType.simpleString()
    empty = spark.createDataFrame([], f"key {key_type}, component int, n long, deviation long, whitened double, "
                                      "explained double, identity_error double")
    if length is None:
        return empty
    if lengths.offset(1).limit(1).count():
        usable = checkpointed(usable.where(F.size("vector") == length["length"]))
    distinct = checkpointed(usable.select("vector").distinct().select(F.lit(0).alias("key"), "vector"))
    fitted = fit_whitening(distinct, components)
    if not fitted.matrix.size:
        return empty
    error = identity_error(project(distinct, fitted), fitted.n)
    explained = F.array(*map(F.lit, fitted.explained.tolist()))
    found = project(usable, fitted).select("key", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return found.select("key", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
                        "whitened", explained[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"))
