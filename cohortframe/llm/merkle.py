"""Merkle tree over the rows of a dataset: one root, and for each row the proof that leads to it.

Rows are leaves in the order of their ids, in one tree for each group; the roots
of the groups are the leaves of the tree above. In each level every RUN
consecutive nodes form a run and become their hash. A window over the run gives
every node its siblings, as columns at fixed offsets before and after it that are
empty outside the run. The first node of each run hashes all of it and goes on
as the parent. No window or task holds more of a group than single runs.

Proofs are built on the way back: each level's nodes take over what their
parent needs to reach the root.

Only DataFrame functions are used.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortframe.llm.groups import with_group
from cohortframe.llm.inputs import read, written
from cohortframe.operators.relational import number_within_groups

#: Consecutive nodes that have one parent.
RUN = 16


def hashed(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the texts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def row_hash(*values: Column) -> Column:
    """Hash of a row: each value as its UTF-8 byte count, a colon and itself; ``-`` if it is null."""
    texts = [value.cast("string") for value in values]
    return hashed(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded(leaf: Column, proof: Column) -> Column:
    """Root that ``leaf`` leads to with the siblings in ``proof``."""
    return F.aggregate(proof, leaf, lambda node, level: hashed(level["before"], node, level["after"]))


def siblings_hash(proof: Column) -> Column:
    """Hash of all siblings in ``proof``, level by level."""
    return hashed(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""))


def with_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` with their ``run``, the ``slot`` in it, and the siblings ``before`` and ``after`` each."""
    nodes = nodes.withColumns({"run": F.expr(f"at div {RUN}"), "slot": F.expr(f"at % {RUN}")})
    window = "OVER (PARTITION BY tree, run ORDER BY at)"
    before = ", ".join(f"if(slot >= {k}, lag(digest, {k}) {window}, null)" for k in range(RUN - 1, 0, -1))
    after = ", ".join(f"if(slot + {k} < length, lead(digest, {k}) {window}, null)" for k in range(1, RUN))
    nodes = nodes.withColumn("length", F.expr(f"least({RUN}, last - run * {RUN} + 1)"))
    return nodes.withColumns({"before": F.expr(f"concat_ws('', {before})"), "after": F.expr(f"concat_ws('', {after})")}).drop("length")


def grown(leaves: DataFrame) -> list[DataFrame]:
    """The levels of the trees of ``leaves``, which come first.

    Nodes have ``tree``, ``at`` (from 0, without gaps), ``last`` (the tree's
    highest ``at`` in this level) and ``digest``. A tree ends in the level where
    it has one node.
    """
    levels = [leaves]
    while True:
        firsts = with_siblings(levels[-1].where("last > 0").select("tree", "at", "last", "digest")).where("slot = 0")
        parents = firsts.select("tree", F.col("run").alias("at"), F.expr(f"last div {RUN}").alias("last"), hashed(F.col("digest"), F.col("after")).alias("digest"))
        parents = written(parents, "merkle_nodes")
        if parents.isEmpty():
            return levels
        levels.append(parents)


def proven(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves of ``levels`` with ``subroot``, ``root`` and ``proof``; ``tops`` has these for the top of each ``tree``."""
    found = None
    for level in reversed(levels):
        result = level.where("last = 0").join(tops, "tree")
        if found is not None:
            parents = found.select("tree", F.col("at").alias("run"), "subroot", "root", F.col("proof").alias("onward"))
            below = with_siblings(level.where("last > 0")).join(parents, ["tree", "run"])
            below = below.withColumn("proof", F.concat(F.array(F.struct("before", "after")), "onward"))
            result = result.unionByName(below.select(*result.columns))
        found = result if level is levels[0] else written(result, "merkle_proofs")
    return found


def placed(leaves: DataFrame, order: str) -> DataFrame:
    """``leaves`` with their place ``at`` in ``tree`` by ``order``, and the ``last`` one there."""
    partitions = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = number_within_groups(leaves, ["tree"], order, "at", partitions).withColumn("at", F.col("at") - 1)
    sizes = numbered.groupBy("tree").agg(F.count("*").alias("size"))
    return with_group(numbered, sizes, "tree", "size").withColumn("last", F.col("size") - 1).drop("size")


def manifest(rows: DataFrame, group_column: str = "source", id_column: str = "doc_id", leaf_column: str = "leaf") -> DataFrame:
    """``rows`` with the ``subroot`` of their group, the ``root`` of all, and the ``proof`` from leaf to root.

    ``proof`` lists, from the leaf upwards, the hashes that stand ``before`` and
    ``after`` the node in its run. Groups are ordered by their UTF-8 bytes, the
    null group first, and rows by id, a null id first; rows of one id by their
    leaf hash, so repeated rows are leaves of their own. A group of one row is
    its own subroot. Columns named like the three new ones are replaced. An
    empty table gives an empty result. Leaf hashes must not be null.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit(""))
    place = F.struct(F.col(id_column).alias("id"), F.col(leaf_column).alias("leaf"))
    leaves = rows.select(tree.alias("tree"), place.alias("place"), F.col(leaf_column).alias("digest"), F.struct(*rows.columns).alias("row"))
    levels = grown(placed(leaves, "place"))
    subroots = reduce(DataFrame.unionByName, [level.where("last = 0").select("tree", "digest") for level in levels])
    above = grown(placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), "group"))
    none = F.expr("cast(array() as array<struct<before: string, after: string>>)")
    top = above[-1].select("tree", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), none.alias("proof"))
    tops = written(proven(above, top).select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "proof"), "merkle_subroots")
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("subroot", "root", "proof")]
    return proven(levels, tops).select(*kept, "subroot", "root", "proof")


def verified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in the manifest of all, checked against a copy in which some texts were altered.

    In the copy the texts of about a fifth of the documents, drawn by their id,
    have lost their capital letters.
    """
    docs = read(spark, data_dir, "documents")
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.translate("text", ascii_uppercase, ascii_lowercase)).otherwise(F.col("text"))
    before = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "source", row_hash(*before, F.col("text")).alias("leaf"), row_hash(*before, altered).alias("copy"))
    found = manifest(leaves).withColumn("folded_root", folded(F.col("copy"), F.col("proof")))
    return found.select("doc_id", "leaf", "subroot", "root", siblings_hash(F.col("proof")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
