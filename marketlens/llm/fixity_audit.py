"""Fixity audits of web archives: hash trees over records, compared between replicas.

Every WARC record is hashed. Ordered offset ranges of a file are the tree's
leaves' parents: a range covers RANGE_BYTES of the file and hashes the records
that start in it, in offset order; a node above covers FANOUT ranges and hashes
theirs; and so on up to one root for each file. Two replicas are compared from the
roots down. Only children of nodes that differ are looked at on the next level,
so an intact file costs one comparison, and a damaged record is found after one
comparison per level.

A record is found ``changed`` (payload or length differs), ``missing`` or ``extra``
(in one replica only). NULL payloads hash as empty, records with a NULL file or
offset are told apart like any value. Records at one offset of one file are
hashed together in order of their hashes, so repeated rows show. Empty replicas
are equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.shared import checkpointed

#: Bytes of a file that a node of the lowest level covers.
RANGE_BYTES = 1 << 20
#: Nodes that a node of the next level covers.
FANOUT = 16


def warc_record(url: Column, payload: Column, record_id: Column) -> Column:
    """Bytes of a WARC resource record holding a page."""
    body = F.coalesce(payload, F.lit("")).cast("binary")
    header = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(record_id.cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "),
        F.coalesce(url, F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"),
    )
    return F.concat(header.cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))


def _joined(hashes: str) -> Column:
    """One hash over the hashes of a node's children, which come as (position, hash)."""
    parts = F.transform(F.array_sort(F.collect_list(F.struct("at", hashes))), lambda c: F.concat_ws(":", c["at"], c[hashes]))
    return F.sha2(F.concat_ws(",", parts), 256)


def hash_tree(records: DataFrame) -> list[DataFrame]:
    """Levels of the trees, records first, one root for each file last.

    ``records`` has file, offset and record (binary). Every level has ``file``,
    ``at`` (the record's offset or the node's number) and ``hash``.
    """
    digest = F.sha2(F.coalesce("record", F.lit(b"")), 256)
    leaves = records.select("file", F.col("offset").cast("long").alias("at"), digest.alias("hash"))
    level = checkpointed(leaves)
    levels = [level]
    width = RANGE_BYTES
    while True:
        nodes = level.withColumn("node", F.floor(F.col("at") / width)).groupBy("file", "node").agg(_joined("hash").alias("hash"))
        level = checkpointed(nodes.select("file", F.col("node").alias("at"), "hash"))
        levels.append(level)
        width = FANOUT
        if not level.where("at > 0").take(1):
            return levels


def _different(one: DataFrame, other: DataFrame) -> DataFrame:
    """Nodes or records that are not the same in both, with what is the matter."""
    sides = [level.groupBy("file", "at").agg(F.sort_array(F.collect_list("hash")).alias(name)) for level, name in ((one, "a"), (other, "b"))]
    both = sides[0].join(sides[1].withColumnsRenamed({"file": "f", "at": "o"}), F.expr("file <=> f AND at <=> o"), "full_outer")
    finding = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "extra").otherwise("changed")
    return both.where("NOT a <=> b").select(F.coalesce("file", "f").alias("file"), F.coalesce("at", "o").alias("at"), finding.alias("finding"))


def _below(level: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """Rows of a level under the given nodes of the next."""
    parents = nodes.select(F.col("file").alias("f"), F.col("at").alias("node"))
    return level.join(parents, F.col("file").eqNullSafe(F.col("f")) & F.floor(F.col("at") / width).eqNullSafe(F.col("node")), "left_semi")


def audit(original: Sequence[DataFrame], replica: Sequence[DataFrame]) -> DataFrame:
    """``(file, offset, finding)`` for every record of the replica that is not as in the original."""
    while len(original) < len(replica):
        original = [*original, original[-1]]
    while len(replica) < len(original):
        replica = [*replica, replica[-1]]
    found = _different(original[-1], replica[-1])
    for number in range(len(original) - 2, -1, -1):
        width = FANOUT if number else RANGE_BYTES
        found = _different(_below(original[number], found, width), _below(replica[number], found, width))
    return found.select("file", F.col("at").alias("offset"), "finding")
