"""Trie of the turn prefixes that conversations share.

Every distinct sequence of first turns is a node; serving or training can compute
it once for all conversations that begin with it.

1. Equal conversations become one sequence of turn digests, with its members.
2. Sequences are sorted across partitions.  Neighbours have an edge whose depth is
   the length of their longest common prefix (LCP).
3. In each partition, a union-find takes the edges in descending depth.  Every
   merge of two components makes or widens the branching node at that depth; the
   nodes between two merges have one child each.
4. A node can reach beyond its partition only if it is a prefix of the first or
   the last sequence there.  These few nodes are what remains of a partition's
   forest; their counts are added up across the boundaries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdnpulse.llm.lineage import checkpointed
from cdnpulse.operators.lookups import sized_broadcast

DIGEST_BYTES = 16
#: Members are hashed in runs of so many consecutive ids.
RUN_IDS = 4096
NO_ENDS = hashlib.sha256(b"").hexdigest()
MAX_BROADCAST_NODES = 2_000_000


def turn_sequence(turns: Column) -> Column:
    """Digests of all turns end to end.  Sequences in the order of these bytes
    stand beside those that they share most turns with."""
    def digest(turn: Column) -> Column:
        return F.md5(F.concat(F.length(turn["role"]).cast("string"), F.lit(":"), turn["role"], turn["text"]).cast("binary"))

    return F.unhex(F.array_join(F.transform(turns, digest), ""))


def gather_turns(rows: DataFrame) -> DataFrame:
    """``conv_id, turns`` from turn rows ``conv_id, turn, role, text``, ordered by
    turn (null first), then role and text.  A null role or text is empty; rows
    without a ``conv_id`` belong to no conversation.  One conversation has to fit
    into a task."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")))


def distinct_sequences(conversations: DataFrame) -> DataFrame:
    """``sequence, sizes, conv_id, n_convs, ends_sha256`` for each distinct
    conversation: its members' smallest id, number and the hash of their ids.

    A hash takes its input in order, so one task goes through a group's ids; it
    gets them joined, ``RUN_IDS`` a row, and holds one row at a time."""
    members = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), turn_sequence(F.col("turns")).alias("sequence"),
        F.transform("turns", lambda t: F.octet_length(t["text"]).cast("long")).alias("sizes"))
    runs = members.withColumn("key", F.md5("sequence")).groupBy("key", F.floor(F.col("conv_id") / RUN_IDS).alias("run")).agg(
        F.first("sequence").alias("sequence"), F.first("sizes").alias("sizes"), F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"), F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest, held = None, None, None

        def out(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.binary(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                              ["sequence", "sizes", "conv_id", "n_convs", "ends_sha256"])

        for batch in batches:
            done = []
            for run_key, _, sequence, sizes, conv_id, n, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if run_key != key:
                    if held:
                        done.append((*held, digest.hexdigest()))
                    key, held, digest = run_key, (sequence, sizes, conv_id, n), hashlib.sha256(ids.encode())
                else:
                    held = (*held[:3], held[3] + n)
                    digest.update(b"," + ids.encode())
            if done:
                yield out(done)
        if held:
            yield out([(*held, digest.hexdigest())])

    return runs.repartition("key").sortWithinPartitions("key", "run").mapInArrow(
        join, "sequence binary, sizes array<long>, conv_id long, n_convs long, ends_sha256 string")


def common_turns(a: bytes, b: bytes) -> int:
    """Number of first turns that two sequences share."""
    low, high = 0, min(len(a), len(b)) // DIGEST_BYTES
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * DIGEST_BYTES:middle * DIGEST_BYTES] == b[low * DIGEST_BYTES:middle * DIGEST_BYTES]:
            low = middle
        else:
            high = middle - 1
    return low


def prefix_keys(sequence: bytes, depth: int) -> list[bytes]:
    """A key for each of the sequence's first prefixes, from none to ``depth`` turns."""
    digest, keys = hashlib.md5(), []
    for k in range(depth + 1):
        keys.append(digest.digest())
        digest.update(sequence[k * DIGEST_BYTES:(k + 1) * DIGEST_BYTES])
    return keys


class Forest:
    """The nodes over one partition's sorted sequences.

    ``before`` and ``after`` are the turns shared with the neighbouring partitions'
    sequences, -1 without a neighbour.  A node of at most that depth at an end of
    the partition is open: other partitions have members of it, too.  It counts
    here what no earlier partition has counted."""

    def __init__(self, shared: list[int], sizes: list[np.ndarray], conv_id: list[int], n: list[int], before: int, after: int):
        self.before, self.after = before, after
        length = np.array([len(s) for s in sizes])
        self.first = np.concatenate(([0], np.cumsum(length + 1)))
        # Bytes of each sequence's first 0, 1, 2 ... turns.
        self.bytes = np.concatenate([np.concatenate(([0], np.cumsum(s))) for s in sizes]).astype(np.int64)
        self.last = len(sizes) - 1
        self.nodes: list[tuple] = []
        self._merge(np.array(shared), length.tolist(), list(conv_id), list(n))

    def _cost(self, at: np.ndarray | int, low, high, n):
        """Bytes that ``n`` members save at the nodes of depths ``low + 1`` to
        ``high`` above sequence ``at``; the first member counts where a node begins."""
        start = self.first[at]
        below = self.bytes[start + np.maximum(low, 0)]
        seen = np.where(at == 0, np.clip(self.before, np.maximum(low, 0), high), np.maximum(low, 0))
        return n * (self.bytes[start + high] - below) - (self.bytes[start + high] - self.bytes[start + seen])

    def _merge(self, shared: np.ndarray, depth: list[int], least: list[int], n: list[int]) -> None:
        """Merge neighbours by descending depth.  A component goes by its first
        sequence and stands at the depth of its latest merge."""
        size = self.last + 1
        root, end = list(range(size)), list(range(size))
        children, leaves, saved, ends = [0] * size, [0] * size, [0] * size, [True] * size
        node, n_nodes = list(range(size)), size

        def lift(x: int, to: int, parent: int) -> None:
            """Finish the nodes of component ``x`` that lie deeper than ``to``."""
            if not children[x]:
                leaves[x] = 0 if x == self.last and depth[x] <= self.after else 1
            self.nodes.append((x, end[x], depth[x], to, n[x], least[x], children[x], leaves[x], saved[x], ends[x], node[x], parent))
            saved[x] += int(self._cost(x, to, depth[x], n[x]))
            children[x], ends[x], depth[x], node[x] = 1, False, to, parent

        for right in np.lexsort((np.arange(1, size), -shared[1:])) + 1:
            right, to = int(right), int(shared[right])
            left = right - 1
            while root[left] != left:
                root[left] = root[root[left]]
                left = root[left]
            if depth[left] > to:
                lift(left, to, n_nodes)
                n_nodes += 1
            lift(right, to, node[left])
            root[right], end[left] = left, end[right]
            n[left] += n[right]
            least[left] = min(least[left], least[right])
            children[left] += children[right]
            leaves[left] += leaves[right]
            saved[left] += saved[right]
        lift(0, -1, -1)

    def table(self, ends_sha256: list[str], first: bytes, last: bytes) -> pa.RecordBatch:
        """One row per node.  Open nodes have a ``key``, and children of open
        nodes a ``parent_key``."""
        columns = [np.array(c) for c in zip(*self.nodes)]
        steps = columns[2] - columns[3]
        at, end, top, low, n, least, children, leaves, saved, ends, node, parent = (np.repeat(c, steps) for c in columns)
        within = np.arange(len(at)) - np.repeat(np.cumsum(steps) - steps, steps)
        depth = low + 1 + within
        saved = saved + self._cost(at, depth - 1, top, n)
        # The child that holds the first sequence was counted where it began.
        children = np.where(depth == top, children, 1) - ((at == 0) & (depth < self.before))
        left, right = (at == 0) & (depth <= self.before), (end == self.last) & (depth <= self.after)
        by_node = np.zeros(int(columns[10].max()) + 1, np.int64)
        by_node[columns[10]] = columns[5]
        above = np.where(within > 0, least, by_node[parent])

        keys = [prefix_keys(first, max(self.before, 0)), prefix_keys(last, max(self.after, 0))]
        key, parent_key = np.full(len(at), None, object), np.full(len(at), None, object)
        for k in np.flatnonzero(left | right):
            key[k] = keys[0][depth[k]] if left[k] else keys[1][depth[k]]
        # A parent is open where its depth is, and where it reaches the partition's end.
        lasting = np.zeros(len(by_node), bool)
        lasting[columns[10]] = columns[1] == self.last
        starting = np.zeros(len(by_node), bool)
        starting[columns[10]] = columns[0] == 0
        above_left = np.where(within > 0, at == 0, starting[parent]) & (depth - 1 <= self.before) & (depth > 0)
        above_right = np.where(within > 0, end == self.last, lasting[parent]) & (depth - 1 <= self.after) & (depth > 0)
        for k in np.flatnonzero(above_left | above_right):
            parent_key[k] = keys[0][depth[k] - 1] if above_left[k] else keys[1][depth[k] - 1]
        stops = (depth == top) & ends
        hashes = [ends_sha256[a] if s else NO_ENDS for a, s in zip(at, stops)]
        return pa.RecordBatch.from_arrays([
            pa.array(key, pa.binary()), pa.array(parent_key, pa.binary()), pa.array(least), pa.array(depth),
            pa.array(above, mask=depth == 0), pa.array(n), pa.array(children), pa.array(leaves), pa.array(saved), pa.array(hashes)],
            ["key", "parent_key", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"])


def partition_edges(sequences: DataFrame) -> dict[int, tuple[int, int]]:
    """Per partition of sorted rows ``sequence``: the turns shared with the
    sequences before and after it, -1 if there are none.  Two sequences of each
    partition reach Spark's driver."""

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if batch.num_rows:
                first = first or batch.column(0).slice(0, 1)
                last = batch.column(0).slice(batch.num_rows - 1, 1)
        if first:
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int32()), first, last], ["part", "first", "last"])

    rows = sorted(sequences.select("sequence").mapInArrow(ends, "part int, first binary, last binary").collect())
    shared = [-1, *(common_turns(bytes(a.last), bytes(b.first)) for a, b in zip(rows, rows[1:])), -1]
    return {row.part: (shared[k], shared[k + 1]) for k, row in enumerate(rows)}


def build_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct prefix of the rows ``conv_id, turns``, an array of
    ``role, text`` each:

    ``conv_id`` and ``n_convs``, the smallest id and the number of conversations
    that begin with it; ``depth``, its turns; ``parent_conv_id``, its parent's
    ``conv_id``; ``n_children``; ``n_leaves``, the childless nodes at or below it;
    ``saved_tokens``, the text bytes at or below it that sharing saves; and
    ``ends_sha256``, a hash of the ids of the conversations that end there.

    Ids are distinct whole numbers.  A conversation without turns is a member of
    the root alone; an empty table has no root."""
    sequences = checkpointed(distinct_sequences(conversations).repartitionByRange("sequence").sortWithinPartitions("sequence"))
    edges = partition_edges(sequences)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, after = edges.get(TaskContext.get().partitionId(), (-1, -1))
        shared, sizes, conv_id, n, hashes = [], [], [], [], []
        first = last = None
        for batch in batches:
            for sequence in batch.column(0).to_pylist():
                shared.append(0 if last is None else common_turns(last, sequence))
                first, last = sequence if first is None else first, sequence
            ends = np.cumsum(batch.column(1).value_lengths().to_numpy())
            sizes += np.split(batch.column(1).flatten().to_numpy(), ends[:-1]) if len(ends) else []
            for held, column in zip((conv_id, n, hashes), batch.columns[2:]):
                held += column.to_pylist()
        if sizes:
            yield Forest(shared, sizes, conv_id, n, before, after).table(hashes, first, last)

    nodes = checkpointed(sequences.mapInArrow(
        grow, "key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
              "n_children long, n_leaves long, saved_tokens long, ends_sha256 string"))
    merged = checkpointed(nodes.where("key is not null").groupBy("key").agg(
        F.first("parent_key", ignorenulls=True).alias("parent_key"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))), F.lit(NO_ENDS)).alias("ends_sha256")))
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("open_parent"))
    every = nodes.where("key is null").unionByName(merged)
    return every.join(sized_broadcast(parents, MAX_BROADCAST_NODES), "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("open_parent", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", "ends_sha256")
