"""Connected components of a graph, given as links or as groups whose members may be linked."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortframe.llm.inputs import written

#: Members of a group that are all compared with each other.
ALL_PAIRS = 8


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected to) for every node of ``links`` (``a``, ``b``).

    In each round every node is replaced by its smallest neighbour, which
    merges the graph into ever fewer nodes until no link is left.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    left = written(both.where("a <> b").distinct(), "links")
    roots = None
    while True:
        to = written(left.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to")), "smallest_neighbours")
        if roots is None:
            roots = to.select(F.col("a").alias("node"), F.col("to").alias("root"))
        else:
            onward = to.select(F.col("a").alias("root"), "to")
            roots = written(roots.join(onward, "root", "left").select("node", F.coalesce("to", "root").alias("root")), "roots")
        one = left.join(to, "a").select(F.col("to").alias("a"), "b")
        two = one.join(to.select(F.col("a").alias("b"), F.col("to").alias("c")), "b").select("a", F.col("c").alias("b"))
        left = written(two.where("a <> b").distinct(), "links")
        if left.isEmpty():
            return roots


def meetings(met: DataFrame) -> DataFrame:
    """The rows of ``met`` whose ``token`` has more than one."""
    groups = met.groupBy("token").agg(F.count("*").alias("members")).where("members > 1")
    return written(met.join(groups, "token").drop("members"), "meetings")


def joined(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` after ``links`` (``a``, ``b``) between some of their nodes, or new ones, are added."""
    new = links.select(F.explode(F.array("a", "b")).alias("node"))
    nodes = written(roots.union(new.select("node", F.col("node").alias("root"))).groupBy("node").agg(F.min("root").alias("root")), "nodes")
    between = links.join(nodes.toDF("a", "x"), "a").join(nodes.toDF("b", "y"), "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
    merged = components(between).toDF("root", "to")
    return nodes.join(merged, "root", "left").select("node", F.coalesce("to", "root").alias("root"))


def connected(met: DataFrame, similar: Callable[[DataFrame], DataFrame], near: Callable[[Column, Column], Column]) -> DataFrame:
    """``node`` and ``root`` of the items that links between members of one group connect.

    ``met`` lists the members of each group: ``token``, ``same`` (the item) and
    what ``near`` needs to know of it. ``near`` takes two such items and tells
    whether they may be linked; ``similar`` returns those of the remaining pairs
    (``a``, ``b``) that are.

    In groups of up to ALL_PAIRS members each is compared with each. Members of
    a larger group are compared with a hub. Those that links connect, in whatever
    way, need no further comparison; while a group still has unconnected
    members, other hubs follow, 32 times as many in each round. So no link is
    lost that would change the result.
    """
    spark = met.sparkSession
    item = F.struct(*[c for c in met.columns if c != "token"])
    met = met.select("token", item.alias("item"))
    tested = spark.createDataFrame([], "a long, b long")
    roots = spark.createDataFrame([], "node long, root long")
    hubs = 1
    while True:
        labelled = met.join(roots, F.col("item.same") == F.col("node"), "left").select("token", "item", F.coalesce("root", "item.same").alias("root"))
        groups = labelled.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("members"))
        unsettled = groups.where("low < high").select("token", (F.col("members") <= ALL_PAIRS).alias("small"))
        labelled = written(labelled.join(unsettled, "token"), "unsettled_meetings")
        if labelled.isEmpty():
            return roots
        draw = F.when(F.col("small"), F.col("item.same")).otherwise(F.pmod(F.xxhash64("item.same"), F.lit(hubs)))
        hub = labelled.groupBy("token", draw.alias("draw")).agg(F.min(F.struct("item", "root")).alias("hub")).select("token", "hub")
        hub = written(hub, "hubs")
        pairs = labelled.join(hub, "token").where((F.col("root") != F.col("hub.root")) & near(F.col("item"), F.col("hub.item")))
        pairs = pairs.select(F.least("item.same", "hub.item.same").alias("a"), F.greatest("item.same", "hub.item.same").alias("b")).distinct()
        pairs = written(pairs.join(tested, ["a", "b"], "left_anti"), "pairs")
        found = written(similar(pairs), "linked_pairs")
        met = labelled.where("not small").select("token", "item").join(hub.select("token", "hub.item"), ["token", "item"], "left_anti")
        met = written(met, "meetings")
        tested = tested.union(pairs)
        if not found.isEmpty():
            roots = written(joined(roots, found), "roots")
        hubs *= 32
