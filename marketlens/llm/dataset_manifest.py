"""A hash-tree manifest of a dataset, and proofs that a document belongs to it.

Every document is a leaf: the SHA-256 of its columns. Each group of documents
(for example a language) has a tree of its own, with the leaves in id order and
up to FANOUT consecutive nodes under one parent; the groups' roots, in group
order, are the leaves of one more tree, whose root stands for the whole dataset.

The manifest is content-addressed: a record maps a node's digest to its
children's digests, and nothing else is needed to prove a document. A proof is
found from the root down. The digits of a leaf's position (its rank in the
group, in base FANOUT) say which child to take on each level; the children not
taken are the proof. Requests that share a way down go there together, so a
node is opened once however many leaves lie below it. Read backwards, the
path folds a leaf up to the root again.

NULL values have a mark of their own in a leaf, NULL groups come first, and
NULL ids come first in their group. Rows that share an id are in order of their
digests, so repeated rows are leaves too. An empty table has no records and no
leaves. Columns not named take no part.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.shared import checkpointed

#: Nodes under one parent.
FANOUT = 8


@dataclass
class Trees:
    """Trees over ranked leaves (tree, at, size, digest).

    ``records`` has a table of digests with their children for every height
    from 1 up, ``roots`` the tree, digest and height of every root.
    """

    leaves: DataFrame
    records: list[DataFrame]
    roots: DataFrame


@dataclass
class Manifest:
    """The groups' trees, and the tree over the groups, whose leaves name their ``group``."""

    groups: Trees
    top: Trees


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the columns: each ``-`` if NULL, else its length in bytes, a colon and its value."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _ranked(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``at``, the row's position in its tree, and ``size``, the rows of the tree.

    Rows are range-partitioned, so one large tree is spread over many tasks;
    a row's position is its place in its partition plus the rows of its tree
    in earlier ones.
    """
    spread = checkpointed(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order))
    placed = spread.withColumns({"part": F.spark_partition_id(), "line": F.monotonically_increasing_id()})
    runs = placed.groupBy("tree", "part").agg(F.min("line").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select(
        "tree",
        "part",
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("size"),
    )
    return placed.join(starts, ["tree", "part"]).withColumn("at", F.col("line") + F.col("shift")).drop("part", "line", "shift")


def _parents(nodes: DataFrame) -> DataFrame:
    children = F.transform(F.array_sort(F.collect_list(F.struct("at", "digest"))), lambda c: c["digest"])
    return (
        nodes.groupBy("tree", "size", F.floor(F.col("at") / FANOUT).alias("at"))
        .agg(children.alias("children"))
        .withColumn("digest", F.sha2(F.array_join("children", ""), 256))
    )


def _grow(leaves: DataFrame) -> Trees:
    largest = leaves.agg(F.max("size")).first()[0] or 0
    level, records, roots = leaves, [], []
    while True:
        width = FANOUT ** len(records)
        roots.append(level.where(F.col("size") <= width).select("tree", "digest", F.lit(len(records)).alias("height")))
        if largest <= width:
            return Trees(leaves, records, reduce(DataFrame.union, roots))
        level = checkpointed(_parents(level.where(F.col("size") > width)))
        records.append(level)


def build_manifest(
    docs: DataFrame,
    columns: Sequence[str],
    id_col: str = "doc_id",
    group_col: str = "lang",
    carry: Mapping[str, Column] | None = None,
) -> Manifest:
    """The manifest of a table; ``carry`` gives further values to keep with each leaf."""
    group = F.col(group_col).cast("string")
    leaves = checkpointed(
        docs.select(
            F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"),  # a NULL group comes first
            F.col(id_col).alias("id"),
            row_digest(*(F.col(c) for c in columns)).alias("digest"),
            F.struct(F.lit(0), *(c.alias(name) for name, c in (carry or {}).items())).alias("carried"),
        )
    )
    groups = _grow(checkpointed(_ranked(leaves, "id", "digest")))
    roots = groups.roots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest", "height")
    return Manifest(groups, _grow(checkpointed(_ranked(roots, "group"))))


def _descend(trees: Trees, starts: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests with the ``digest`` that the descent from ``starts`` leads to, and the ``path`` there.

    ``starts`` has the tree, height and digest of each root, the path to it and
    columns to hand down.
    """
    asked = [requests]
    for _ in trees.records:
        asked.append(asked[-1].select("tree", F.floor(F.col("at") / FANOUT).alias("at")).distinct())
    handed = [c for c in starts.columns if c not in ("tree", "height", "digest")]
    digit = (F.col("at") % FANOUT).cast("int")
    untaken = F.struct(
        F.array_join(F.slice("children", F.lit(1), digit), "").alias("before"),
        F.array_join(F.slice("children", digit + 2, F.lit(FANOUT)), "").alias("after"),
    )
    reached = None
    for height in range(len(trees.records), -1, -1):
        here = asked[height].join(starts.where(F.col("height") == height).drop("height"), "tree")
        if reached is not None:
            record = trees.records[height].select("digest", "children").dropDuplicates(["digest"])
            opened = reached.withColumnRenamed("at", "parent").join(record, "digest").drop("digest")
            below = asked[height].withColumn("parent", F.floor(F.col("at") / FANOUT)).join(opened, ["tree", "parent"])
            taken = {"digest": F.get("children", digit), "path": F.array_append("path", untaken)}
            here = here.unionByName(below.withColumns(taken).select(*here.columns))
        reached = here
    return reached.select(*requests.columns, "digest", *handed)


def prove(manifest: Manifest, requests: DataFrame | None = None) -> DataFrame:
    """Proofs for the leaves that ``requests`` names by ``tree`` and ``at``; by default for every leaf.

    Adds the leaf's ``digest``, its group's ``subroot``, the ``root``, and the
    ``path`` up to it: on each level the joined digests ``before`` and ``after``
    the node under the same parent.
    """
    if requests is None:
        requests = manifest.groups.leaves.select("tree", "at", "id", "carried")
    path = F.array().cast("array<struct<before: string, after: string>>")
    root = manifest.top.roots.withColumns({"path": path, "root": F.col("digest")})
    tops = manifest.top.leaves.select("tree", "at", "group", F.col("height").alias("below"))
    subroots = _descend(manifest.top, root, tops).select(
        F.col("group").alias("tree"), F.col("below").alias("height"), "digest", "path", F.col("digest").alias("subroot"), "root"
    )
    return _descend(manifest.groups, subroots, requests).withColumn("path", F.reverse("path"))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all digests of a path, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along a path."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))
