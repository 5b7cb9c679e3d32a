"""Shards of equal row counts that keep linked documents together.

Documents with one link key (here: equal texts) are linked and form a community;
only one that is larger than a shard is divided, into as few parts as fit. The
largest communities are placed first. Balanced label propagation gives the
others a shard: in every round the documents of a community learn, by a join, in
which shard most of their neighbours are, and move there as far as that shard
has room. Communities that are still divided then, or that found no room, are
placed whole in what is left, and unlinked documents fill the shards up. Counts
differ by one at most, whatever the links, and a community is divided only if
no shard has room for all of it.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortframe.llm.inputs import read, written
from cohortframe.operators.relational import number_within_groups


#: Communities larger than one part in so many of a shard are placed first, one by one.
LARGE = 50


def propagated(members: DataFrame, room: list[int], rounds: int) -> DataFrame:
    """Move the members of each community to the shard where most of them are.

    ``members`` has ``key``, ``community`` and ``shard``. ``room`` is the number
    of rows that each shard may hold; rows of divided communities take none, as
    they are about to leave. Of the communities that want to move into a shard,
    a part in proportion to its free room does so.
    """
    spark = members.sparkSession
    for turn in range(rounds):
        held = members.groupBy("community", "shard").agg(F.count("*").alias("n"))
        wanted = held.groupBy("community").agg(
            F.max_by("shard", F.struct("n", F.xxhash64("community", "shard"))).alias("target"), F.max("n").alias("there"), F.sum("n").alias("all")
        )
        wanted = written(wanted, "wanted_shards")
        # One row per shard.
        whole = F.when(F.col("there") == F.col("all"), F.col("all")).otherwise(0)
        load = wanted.groupBy("target").agg(F.sum(whole).alias("stay"), F.sum(F.col("all") - whole).alias("move")).collect()
        share = [(r.target, min(1.0, max(0.0, (room[r.target] - r.stay) / r.move))) for r in load if r.move]
        if not any(part for _, part in share):
            break
        drawn = F.pmod(F.xxhash64("community", F.lit(turn)), F.lit(1_000_003)) / 1_000_003
        accepted = wanted.where("there < all").join(spark.createDataFrame(share, "target int, share double"), "target").where(drawn < F.col("share"))
        moved = members.join(accepted.select("community", "target"), "community", "left")
        members = written(moved.select("key", "community", F.coalesce("target", "shard").alias("shard")), "shard_labels")
    return members


def fitted(sizes: list[tuple[int, int]], room: list[int]) -> list[tuple[int, int]]:
    """Community and shard of those communities (with their sizes) that fit whole, the largest first, each where it leaves least room.

    What they take is taken off ``room``.
    """
    found = []
    for community, n in sorted(sizes, key=lambda c: (-c[1], c[0])):
        fits = [s for s, free in enumerate(room) if free >= n]
        if fits:
            shard = min(fits, key=room.__getitem__)
            room[shard] -= n
            found.append((community, shard))
    return found


def filling(place: str, room: list[int]) -> Column:
    """Shard of the row numbered ``place`` (from 1) when rows fill the ``room`` of one shard after the other."""
    ends = ", ".join(f"{end}L" for end in accumulate(room))
    return F.expr(f"size(filter(array({ends}), last -> last < {place}))")


def balanced_shards(nodes: DataFrame, shards: int, rounds: int = 4) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0 in each shard) to ``nodes``.

    ``nodes`` has ``id`` and ``link``; rows with one value of ``link`` are
    linked, a null links nothing. Row counts of shards differ by one at most.
    Repeated rows are placed one by one. An empty table stays empty; with fewer
    rows than shards the last shards stay empty.
    """
    spark = nodes.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    nodes = written(nodes.withColumn("key", F.monotonically_increasing_id()), "shard_nodes")
    each, longer = divmod(nodes.count(), shards)
    room = [each + (s < longer) for s in range(shards)]  # the first shards hold one row more

    def numbered(rows: DataFrame, groups: list[str]) -> DataFrame:
        """``rows`` with their ``place`` (from 1), communities in one piece."""
        ordered = rows.withColumn("order", F.struct("community", "key"))
        return written(number_within_groups(ordered, groups, "order", "place", tasks).drop("order"), "numbered_rows")

    def taken(rows: DataFrame) -> None:
        for r in rows.groupBy("shard").agg(F.count("*").alias("n")).collect():
            room[r.shard] -= r.n

    groups = nodes.where("link is not null").groupBy("link").agg(F.count("*").alias("n")).where("n > 1")
    linked = written(nodes.join(groups, "link").select("key", F.xxhash64("link").alias("community"), "n"), "linked_rows")
    parts = numbered(linked.where(F.col("n") > each), ["community"])
    parts = parts.select("key", F.xxhash64("community", F.floor((F.col("place") - 1) / max(each, 1))).alias("community"))
    linked = written(linked.where(F.col("n") <= each).select("key", "community").union(parts), "communities")

    sizes = written(linked.groupBy("community").agg(F.count("*").alias("n")), "community_sizes")
    is_large = F.col("n") > each / LARGE

    def fitting(some: DataFrame) -> DataFrame:
        return written(spark.createDataFrame(fitted([tuple(r) for r in some.collect()], room), "community long, shard int"), "fitted_communities")

    large = fitting(sizes.where(is_large))
    first = linked.join(large, "community").select("key", "shard")

    small = linked.join(sizes.where(~is_large), "community").select("key", "community", F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard"))
    labels = propagated(written(small, "shard_labels"), room, rounds)
    whole = labels.groupBy("community").agg(F.min("shard").alias("shard"), F.max("shard").alias("other")).where("shard = other").select("community")
    settled = numbered(labels.join(whole, "community"), ["shard"])
    limit = F.element_at(F.array(*map(F.lit, room)), F.col("shard") + 1)
    over = written(settled.where(F.col("place") > limit).select("community").distinct(), "communities_without_room")
    second = written(settled.join(over, "community", "left_anti").select("key", "shard"), "settled_rows")
    taken(second)

    # Communities without a shard fill the room that is left; the few that lie on the end of a shard are placed one by one.
    loose = numbered(labels.join(second, "key", "left_anti").select("key", "community"), []).withColumn("shard", filling("place", room))
    ends = loose.groupBy("community").agg(F.min("shard").alias("shard"), F.max("shard").alias("other"), F.count("*").alias("n"))
    ends = written(ends, "loose_communities")
    third = written(loose.join(ends.where("shard = other").select("community"), "community").select("key", "shard"), "filled_rows")
    taken(third)
    cut = fitting(ends.where("shard < other").select("community", "n"))
    fourth = loose.drop("shard").join(cut, "community").select("key", "shard")

    placed = written(first.union(second).union(third).union(fourth), "placed_rows")
    rest = nodes.select("key").join(placed, "key", "left_anti").join(linked, "key", "left")
    rest = numbered(rest, []).select("key", filling("place", room).alias("shard"))
    found = nodes.join(placed.union(rest), "key").withColumn("order", F.struct("id", "key"))
    found = number_within_groups(found, ["shard"], "order", "place", tasks)
    return found.withColumn("slot", F.col("place") - 1).drop("place", "order", "key")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in one of 40 shards of equal row counts, equal texts together."""
    text = F.col("text")
    nodes = read(spark, data_dir, "documents").select(
        F.col("doc_id").alias("id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.when(text.isNotNull(), F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))).alias("link"),
    )
    return balanced_shards(nodes, 40).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "link"
    ).drop("link")
