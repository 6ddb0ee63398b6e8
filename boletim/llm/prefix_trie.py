"""The trie of conversation openings, with subtree totals by time-forward processing.

Conversations that start with the same turns share a node for each common opening.  Every
node passes its subtree's totals to its parent.  Nodes are sorted in reverse level order, so
all children come before their parent, and what they pass on waits in a priority queue that
spills to disk.  Nodes are dealt to shards by subtree: first all subtrees of up to
``SHARD_TURNS`` turns, whose roots then report to the next shards above them, which reach
up to ``SHARD_TURNS`` times as far.  Two or three such passes reach the trie's root.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_TURNS = 100_000
QUEUE_ITEMS = 500_000

_NODE = ["depth", "h1", "h2"]
_TOTALS = ["n_children", "n_leaves", "saved_tokens"]


class SpillingQueue:
    """A priority queue of tuples that keeps at most ``limit`` of them in memory.

    What does not fit goes, sorted, to unnamed temporary files of the task.
    """

    def __init__(self, limit: int = QUEUE_ITEMS):
        self._limit, self._heap, self._runs, self._heads = limit, [], [], []

    def push(self, item: tuple) -> None:
        heapq.heappush(self._heap, item)
        if len(self._heap) > self._limit:
            self._spill()

    def _spill(self) -> None:
        run = tempfile.TemporaryFile()
        self._heap.sort()
        for start in range(0, len(self._heap), 1000):
            pickle.dump(self._heap[start : start + 1000], run)
        run.seek(0)
        self._heap = []
        self._runs.append(_read_run(run))
        self._advance(len(self._runs) - 1)

    def _advance(self, number: int) -> None:
        item = next(self._runs[number], None)
        if item is not None:
            heapq.heappush(self._heads, (item, number))

    def pop_at(self, key: tuple) -> Iterator[tuple]:
        """Take out every item that begins with ``key``, which must be the least key there is."""
        size = len(key)
        while self._heap and self._heap[0][:size] == key:
            yield heapq.heappop(self._heap)
        while self._heads and self._heads[0][0][:size] == key:
            item, number = heapq.heappop(self._heads)
            self._advance(number)
            yield item


def _read_run(run) -> Iterator[tuple]:
    with run:
        while True:
            try:
                yield from pickle.load(run)
            except EOFError:
                return


def pass_totals_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Subtree totals of nodes that arrive in reverse level order; children add to their parents'."""
    waiting = SpillingQueue()
    for batch in batches:
        rows = batch.to_pydict()
        out = {name: [] for name in _TOTALS}
        for depth, conv_id, parent, is_top, own, children, leaves, saved in zip(
            *(rows[k] for k in ("depth", "conv_id", "parent_conv_id", "is_top", "own", *_TOTALS)), strict=True
        ):
            saved += own
            for _, _, more_leaves, more_saved in waiting.pop_at((-depth, conv_id)):
                children += 1
                leaves += more_leaves
                saved += more_saved
            leaves = leaves or 1
            if not is_top:
                waiting.push((1 - depth, parent, leaves, saved))
            for name, value in zip(_TOTALS, (children, leaves, saved), strict=True):
                out[name].append(value)
        kept = [batch.column(k) for k in ("depth", "conv_id", "parent_conv_id", "is_top")]
        totals = [pa.array(out[name], pa.int64()) for name in _TOTALS]
        yield pa.RecordBatch.from_arrays([*kept, *totals], ["depth", "conv_id", "parent_conv_id", "is_top", *_TOTALS])


def digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined conv_ids of each node, which arrive together and in order."""
    last, digest = None, None

    def finished() -> pa.RecordBatch:
        columns = [pa.array([v], pa.int64()) for v in last]
        return pa.RecordBatch.from_arrays([*columns, pa.array([digest.hexdigest()])], [*_NODE, "ends_sha256"])

    for batch in batches:
        for *node, conv_id in zip(*(batch.column(k).to_pylist() for k in (*_NODE, "conv_id")), strict=True):
            if node == last:
                digest.update(b",%d" % conv_id)
                continue
            if last is not None:
                yield finished()
            last, digest = node, hashlib.sha256(b"%d" % conv_id)
    if last is not None:
        yield finished()


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each opening of each conversation, the empty one included.

    ``h1`` and ``h2`` are a 128-bit hash of the opening's turns, ``p1`` and ``p2`` of the opening
    one turn shorter; ``below`` counts the openings from here to the conversation's end.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    own = [F.xxhash64("depth", "role", "text"), F.xxhash64("text", "role", "depth")]
    steps = (
        turns.where("conv_id is not null")
        .select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("depth", F.row_number().over(in_order).cast("long"))
        .withColumns({"o1": own[0], "o2": own[1]})
        .withColumns({"h1": F.bit_xor("o1").over(so_far), "h2": F.bit_xor("o2").over(so_far)})
        .withColumn("turns", F.count("*").over(Window.partitionBy("conv_id")))
    )
    steps = steps.select(
        "conv_id",
        *_NODE,
        F.col("h1").bitwiseXOR(F.col("o1")).alias("p1"),
        F.col("h2").bitwiseXOR(F.col("o2")).alias("p2"),
        F.octet_length("text").cast("long").alias("size"),
        (F.col("turns") - F.col("depth") + 1).alias("below"),
    )
    everyone = turns.select("conv_id", F.lit(1).alias("n"))
    if conversations is not None:
        everyone = everyone.unionByName(conversations.select("conv_id", F.lit(0).alias("n")))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    starts = everyone.where("conv_id is not null").groupBy("conv_id").agg((F.sum("n") + 1).alias("below"))
    return steps.unionByName(
        starts.select(
            "conv_id", *[zero.alias(k) for k in _NODE], none.alias("p1"), none.alias("p2"), zero.alias("size"), "below"
        )
    )


def _reach(openings: Column, shard_turns: int) -> Column:
    """The pass that handles a node: 0 below ``shard_turns`` openings, 1 below their square, and so on."""
    return F.floor(F.log(openings.cast("double")) / F.log(F.lit(float(shard_turns)))).cast("int")


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS
) -> DataFrame:
    """A row for each distinct opening of the conversations, with its subtree's totals.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns follow by ``turn``, null first, then role and text; null roles and texts are empty;
    rows without a conv_id belong to no conversation and are ignored.  ``conversations`` may
    name further conv_ids, which have no turns.  No conversations give no rows.

    An opening is named by the smallest ``conv_id`` that starts with it and its number of turns,
    ``depth``.  The result adds ``parent_conv_id`` (null for the empty opening), ``n_convs``
    (conversations that start with it), ``n_children``, ``n_leaves`` (childless openings in its
    subtree, itself included), ``saved_tokens`` (bytes of the subtree's turns that need not be
    stored again, as conversations share them) and ``ends_sha256`` (of the comma-joined conv_ids
    that end there).  One conversation's turns pass through one task as a stream, and so do
    the conv_ids of equal conversations, whose digest has to be taken in order.
    """
    paths = conversation_paths(turns, conversations).checkpoint()
    found = paths.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.max("size").alias("size"),
        F.max("p1").alias("p1"),
        F.max("p2").alias("p2"),
        _reach(F.sum("below"), shard_turns).alias("reach"),
    )
    found = found.checkpoint()
    above = found.select((F.col("depth") + 1).alias("depth"), F.col("h1").alias("p1"), F.col("h2").alias("p2"),
                         F.col("conv_id").alias("parent_conv_id"), F.col("reach").alias("parent_reach"))
    # The top of a node's shard: the first opening of its conversation with the same reach.
    tops = (
        paths.select("conv_id", *_NODE)
        .join(found.select(*_NODE, F.col("conv_id").alias("named"), "reach"), _NODE)
        .groupBy("conv_id", "reach")
        .agg(F.min(F.struct("depth", "named")).alias("top"))
    )
    nodes = (
        found.join(above, ["depth", "p1", "p2"], "left")
        .join(tops, ["conv_id", "reach"])
        .select(
            "conv_id", *_NODE, "parent_conv_id", "n_convs", "reach", "top",
            ((F.col("n_convs") - 1) * F.col("size")).alias("own"),
            (F.col("parent_reach").isNull() | (F.col("parent_reach") > F.col("reach"))).alias("is_top"),
        )
        .checkpoint()
    )
    totals = None
    for (reach,) in sorted(nodes.select("reach").distinct().collect()):
        passed = _one_pass(nodes.where(F.col("reach") == reach), totals).checkpoint()
        totals = passed if totals is None else totals.unionByName(passed)
    if totals is None:
        totals = _one_pass(nodes, None)
    ends = (
        paths.where("below = 1")
        .select(*_NODE, "conv_id")
        .repartition(*_NODE)
        .sortWithinPartitions(*_NODE, "conv_id")
        .mapInArrow(digest_ends, "depth long, h1 long, h2 long, ends_sha256 string")
    )
    return (
        nodes.select(*_NODE, "conv_id", "n_convs")
        .join(totals.drop("is_top"), ["conv_id", "depth"])
        .join(ends, _NODE, "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", *_TOTALS,
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )


def _one_pass(nodes: DataFrame, below: DataFrame | None) -> DataFrame:
    """Totals of the nodes of one reach, given those of all smaller reaches."""
    nothing = F.lit(0).cast("long")
    if below is None:
        nodes = nodes.withColumns({name: nothing for name in _TOTALS})
    else:
        reports = (
            below.where("is_top")
            .groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
            .agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
        )
        nodes = nodes.join(reports, ["conv_id", "depth"], "left").fillna(0, _TOTALS)
    return (
        nodes.select("depth", "conv_id", "parent_conv_id", "is_top", "own", *_TOTALS, "top")
        .repartition("top")
        .sortWithinPartitions(F.desc("depth"), "conv_id")
        .drop("top")
        .mapInArrow(pass_totals_up, "depth long, conv_id long, parent_conv_id long, is_top boolean, "
                                    "n_children long, n_leaves long, saved_tokens long")
    )
