"""Merkle manifests of datasets: one digest for all rows, and a witness per row.

The rows of a group are leaves of a tree in which every few consecutive nodes have a common
parent; the groups' roots are the leaves of a last tree.  Trees grow by appending: a new
leaf joins the open subtrees, and whenever siblings are complete, the witnesses of all
leaves below them get one step longer.  Each task appends one aligned block of leaves.  The
roots of blocks are then appended in the same way, until every tree has one root.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import stored

#: One step up: the digests of the siblings before and behind the node.
WITNESS = "array<struct<before:binary,behind:binary>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of values as text, each led by its number of UTF-8 bytes; null counts as ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)).cast("binary"), 256)


def siblings_digest(witness: Column) -> Column:
    """SHA-256 of all siblings' digests on the way from a leaf to the root."""
    steps = F.transform(witness, lambda s: F.concat(F.lower(F.hex(s["before"])), F.lower(F.hex(s["behind"]))))
    return F.sha2(F.array_join(steps, "").cast("binary"), 256)


def folded_root(leaf: Column, witness: Column) -> Column:
    """The root that a leaf's digest and its witness lead to."""
    up = lambda node, s: F.sha2(F.concat(F.lower(F.hex(s["before"])), node, F.lower(F.hex(s["behind"]))).cast("binary"), 256)
    return F.aggregate(witness, leaf, up)


class GrowingTree:
    """A tree that takes leaves one by one and extends their witnesses as siblings complete."""

    def __init__(self, arity: int):
        self.arity = arity
        self.open: list[list[tuple[str, list[int]]]] = []  # by height: nodes without a parent, with their leaves
        self.witnesses: list[list[tuple[bytes, bytes]]] = []

    def append(self, leaf: str) -> None:
        self.witnesses.append([])
        self.add(0, leaf, [len(self.witnesses) - 1])

    def add(self, height: int, node: str, leaves: list[int]) -> None:
        if height == len(self.open):
            self.open.append([])
        self.open[height].append((node, leaves))
        if len(self.open[height]) == self.arity:
            self.complete(height)

    def complete(self, height: int) -> None:
        """Give the open nodes of one height their parent."""
        run, self.open[height] = self.open[height], []
        nodes = [node for node, _ in run]
        for i, (_, leaves) in enumerate(run):
            step = bytes.fromhex("".join(nodes[:i])), bytes.fromhex("".join(nodes[i + 1 :]))
            for leaf in leaves:
                self.witnesses[leaf].append(step)
        self.add(height + 1, sha256("".join(nodes).encode()).hexdigest(), [leaf for _, leaves in run for leaf in leaves])

    def finish(self, height: int | None) -> str:
        """The node that stands above all leaves: at ``height``, or where only one is left."""
        at = 0
        while at != height and (height is not None or len(self.open[at]) != 1 or any(self.open[at + 1 :])):
            if self.open[at]:
                self.complete(at)
            at += 1
        return self.open[at][0][0]


def numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Adds each row's ``position`` (from 0) in its tree and the ``size`` of the tree.

    Rows are dealt out by ranges of (tree, order), so a tree with most of the rows spreads
    over many tasks; only the number of rows per task and tree is summed up.
    """
    # Sorting samples its input first; once stored, the rows aren't computed twice.
    rows = stored(rows, "leaves")
    sorted_rows = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    sorted_rows = stored(sorted_rows.withColumn("at", F.monotonically_increasing_id()), "ordered-leaves")
    task = F.shiftright("at", 33)  # as Spark builds these ids
    runs = sorted_rows.groupBy(tree, task.alias("task")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    own = Window.partitionBy(tree)
    before = F.coalesce(F.sum("n").over(own.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select(tree, "task", (before - F.col("first")).alias("shift"), F.sum("n").over(own).alias("size"))
    placed = sorted_rows.withColumn("task", task).join(runs, [tree, "task"])
    return placed.withColumn("position", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def witnessed(rows: DataFrame, tree: str, leaf: str, order: list[str], arity: int = 3, height: int = 7) -> DataFrame:
    """``rows`` with ``position``, the ``root`` of their tree and their ``witness``.

    Rows with the same value of ``tree`` (text, not null) are leaves of one tree in the
    given order; ``leaf`` holds their digests.  A task holds one block of arity**height
    leaves at a time.
    """
    block = arity**height

    def grow(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        growing = GrowingTree(arity)
        for node in table[leaf].to_pylist():
            growing.append(node)
        top = growing.finish(None if table["size"][0].as_py() <= block else height)
        steps = [[{"before": a, "behind": b} for a, b in w] for w in growing.witnesses]
        kind = pa.list_(pa.struct([("before", pa.binary()), ("behind", pa.binary())]))
        return table.append_column("top", pa.array([top] * len(table), pa.string())).append_column("witness", pa.array(steps, kind))

    levels, nodes = [], numbered(rows, tree, order)
    while True:
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        blocks = nodes.groupBy(tree, F.expr(f"position div {block}")).applyInArrow(grow, f"{schema}, top string, witness {WITNESS}")
        levels.append(stored(blocks, "subtrees"))
        firsts = levels[-1].where(f"size > {block} and position % {block} = 0")
        if firsts.isEmpty():
            break
        nodes = firsts.select(tree, F.col("top").alias(leaf), F.expr(f"(size + {block - 1}) div {block}").alias("size"),
                              F.expr(f"position div {block}").alias("position"))
    done = levels.pop().withColumnRenamed("top", "root")
    while levels:
        above = done.select(tree, F.col("position").alias("block"), "root", F.col("witness").alias("rest"))
        own = levels.pop().withColumn("block", F.expr(f"position div {block}"))
        done = own.join(above, [tree, "block"], "left").withColumn("root", F.coalesce("root", "top"))
        done = done.withColumn("witness", F.concat("witness", F.coalesce("rest", F.array().cast(WITNESS)))).drop("block", "rest", "top")
    return done.drop("size")


def manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf", arity: int = 3) -> DataFrame:
    """``rows`` with the ``subroot`` of their group, the ``root`` of all and their ``witness``.

    ``leaf`` holds a digest of each row, as ``row_digest`` gives it.  A group's leaves
    stand in ascending ``order``, missing values first; rows equal in it, by their digests.
    Every ``arity`` consecutive nodes get a parent, the last ones too if they are fewer,
    until one node is left.  Groups ascend by the bytes of their names, rows without a
    group first.  All columns of ``rows`` stay; names that start with ``_tree`` and those of
    the new columns are taken.
    """
    named = rows.withColumn("_tree", F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")))
    payload = F.struct(*(named[c] for c in rows.columns)).alias("row")
    leaves = named.select("_tree", payload, F.col(order).alias("key"), F.col(leaf).alias("leaf"))
    inner = witnessed(leaves, "_tree", "leaf", ["key", "leaf"], arity)
    groups = inner.where("position = 0").select(F.lit("").alias("all"), F.col("_tree").alias("name"), F.col("root").alias("leaf"))
    outer = witnessed(groups, "all", "leaf", ["name"], arity)
    outer = outer.select(F.col("name").alias("_tree"), F.col("root").alias("top"), F.col("witness").alias("rest"))
    joined = inner.join(outer, "_tree")
    return joined.select("row.*", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("witness", "rest").alias("witness"))
