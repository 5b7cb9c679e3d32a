"""Benchmark passages in training documents, found with a positional inverted index.

A window is a phrase of a benchmark item: its words at offsets 0, 1, 2, ... The
index lists where a term stands (document and position). Each window is looked
up by its rarest term in the corpus: the postings of that term, moved back by
its offset, are the places where the window could begin. The lists of its next
rarest terms, moved back likewise, narrow these places down, and the windows
left over are compared word for word.

Passages in which a few words were inserted, dropped or changed are found by
proximity: some of a window's rarest terms still stand about as far apart as in
the window, and the words around them are compared by their edit distance.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortframe.llm.inputs import read, written

#: Everything but digits, ASCII letters and characters beyond ASCII separates words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


#: Words of a window, and how many of its rarest terms are looked up first.
WINDOW, RAREST = 13, 2
#: A document is contaminated if at least one word in so many is in a benchmark window.
HIT_PART = 20
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column) -> Column:
    """Words of a text, A to Z in lower case; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower())
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def item_windows(items: DataFrame, id_column: str, text_column: str, length: int) -> DataFrame:
    """``item`` and ``words`` of every window; an item of fewer words is one window, one without words has none."""
    words = items.select(F.coalesce(F.col(id_column).cast("string"), F.lit("null")).alias("item"), words_of(F.col(text_column)).alias("all"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - length + 1, F.lit(1)))
    found = words.where(F.size("all") > 0).select("item", "all", F.explode(starts).alias("start"))
    return found.select("item", F.slice("all", F.col("start"), length).alias("words")).distinct()


def posting_lists(docs: DataFrame, terms: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Where each of ``terms`` stands: ``term``, ``doc``, ``pos``. The empty term stands at the end of every document."""
    words = F.concat(words_of(F.col(text_column)), F.array(F.lit("")))
    placed = docs.select(F.col(id_column).alias("doc"), F.posexplode(words).alias("pos", "term"))
    return written(placed.join(terms, "term"), "postings")


def occurrences(postings: DataFrame, windows: DataFrame) -> DataFrame:
    """``doc``, ``start``, ``window`` and ``length`` of every place where a whole window stands.

    ``windows`` has ``window`` (a key) and ``words``.
    """
    rarity = postings.groupBy("term").agg(F.count("*").alias("n"))
    terms = written(
        windows.select("window", F.size("words").alias("length"), F.posexplode("words").alias("offset", "term")).join(rarity, "term", "left"), "window_terms"
    )
    ranked = terms.groupBy("window", "length").agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "term"))).alias("all"))
    possible = ranked.where(F.col("all")[0]["n"] > 0)
    rarest = written(possible.select("window", "length", F.posexplode(F.slice("all", 1, RAREST)).alias("rank", "one")).select("window", "length", "rank", "one.offset", "one.term"), "rarest_terms")
    begins = postings.join(rarest, "term").select("doc", (F.col("pos") - F.col("offset")).alias("start"), "window", "length", F.expr("shiftleft(1, rank)").alias("bit"))
    met = begins.groupBy("doc", "start", "window", "length").agg(F.bit_or("bit").alias("bits"))
    places = written(met.where(F.col("bits") == F.expr(f"shiftleft(1, least(length, {RAREST})) - 1")).drop("bits"), "window_places")
    # All terms of a window must stand in their places, not only the rarest.
    due = places.join(terms.select("window", "offset", "term"), "window").withColumn("pos", F.col("start") + F.col("offset"))
    there = postings.join(written(places.select("doc").distinct(), "documents_with_places"), "doc", "left_semi").distinct()
    whole = due.join(there, ["doc", "pos", "term"]).groupBy("doc", "start", "window", "length").agg(F.count("*").alias("n"))
    return whole.where(F.col("n") == F.col("length")).drop("n")


def near_occurrences(postings: DataFrame, windows: DataFrame, edits: int = 1) -> DataFrame:
    """``doc``, ``start``, ``window``, ``length`` and ``edits`` of every place where a window stands with at most ``edits`` words inserted, dropped or changed.

    ``postings`` and ``windows`` are those of ``occurrences``. ``length`` is that
    of the passage in the document, the one of fewest edits from this start, the
    shortest of equal ones. An exact passage is also near from the starts next to
    it. Windows of up to ``edits`` + 1 words must stand there unchanged.
    """
    rarity = postings.groupBy("term").agg(F.count("*").alias("n"))
    terms = windows.select("window", F.posexplode("words").alias("offset", "term")).join(rarity, "term", "left")
    ranked = terms.groupBy("window").agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "term"))).alias("all"))
    # Of two terms more than there may be edits, two at least are left, moved by no more words than there are edits.
    allowed = F.when(F.size("all") > edits + 1, edits).otherwise(0)
    rarest = ranked.select("window", allowed.alias("most"), F.size("all").alias("size"), F.posexplode(F.slice("all", 1, edits + 2)).alias("rank", "one"))
    rarest = written(rarest.select("window", "most", "size", "rank", "one.offset", "one.term"), "rarest_terms")
    begins = postings.join(rarest, "term").withColumn("start", F.explode(F.expr("sequence(pos - offset - most, pos - offset + most)")))
    met = begins.where("start >= 0").groupBy("doc", "start", "window", "most", "size").agg(F.count_distinct("rank").alias("ranks"))
    places = written(met.where("ranks >= least(size, 2)").drop("ranks").join(windows.select("window", "words"), "window"), "near_places")
    # Each word becomes one character, the same for equal words of the window and another one for all words that it lacks.
    sign = "decode(unhex(hex(19968 + {0})), 'UTF-16BE')"
    around = places.withColumn("pos", F.explode(F.expr("sequence(start, start + size + most - 1)")))
    there = around.join(postings.distinct(), ["doc", "pos"], "left")
    spelled = there.withColumn("sign", F.expr(sign.format("coalesce(array_position(words, term), 0)")))
    spelled = spelled.groupBy("doc", "start", "window", "most", "size", "words").agg(F.sort_array(F.collect_list(F.struct("pos", "sign"))).alias("signs"))
    spelled = spelled.withColumn("text", F.array_join("signs.sign", ""))
    spelled = spelled.withColumn("phrase", F.expr(f"array_join(transform(words, w -> {sign.format('array_position(words, w)')}), '')"))
    tries = "transform(sequence(size - most, size + most), n -> struct(levenshtein(phrase, left(text, n)) AS edits, n AS length))"
    best = spelled.withColumn("best", F.array_min(F.expr(tries))).where("best.edits <= most")
    return best.select("doc", "start", "window", "best.length", "best.edits")


def near_passages(
    docs: DataFrame, items: DataFrame, length: int = WINDOW, edits: int = 1, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id"
) -> DataFrame:
    """Document id, ``item``, ``start``, ``length`` and ``edits`` of passages that differ from a benchmark window by at most ``edits`` words."""
    windows = written(item_windows(items, item_column, "text", length).withColumn("window", F.xxhash64("words")), "windows")
    phrases = windows.select("window", "words").distinct()
    vocabulary = written(phrases.select(F.explode("words").alias("term")).distinct(), "benchmark_terms")
    found = near_occurrences(posting_lists(docs, vocabulary, id_column, text_column), phrases, edits)
    return found.join(windows.select("window", "item"), "window").select(F.col("doc").alias(id_column), "item", "start", "length", "edits").distinct()


def contamination(
    docs: DataFrame, items: DataFrame, length: int = WINDOW, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id"
) -> DataFrame:
    """One row per document id: ``n_words``, ``n_hit`` (words inside an occurring window), ``items``, ``contaminated``.

    ``items`` lists the benchmark items with occurring windows, as sorted
    strings. Null and empty texts have no words. Equal rows count as one
    document; null item ids read ``null``; an empty benchmark hits nothing.
    """
    windows = written(item_windows(items, item_column, "text", length).withColumn("window", F.xxhash64("words")), "windows")
    phrases = windows.select("window", "words").distinct()
    ends = docs.sparkSession.createDataFrame([("",)], "term string")
    vocabulary = written(phrases.select(F.explode("words").alias("term")).union(ends).distinct(), "benchmark_terms")
    postings = posting_lists(docs, vocabulary, id_column, text_column)
    lengths = postings.where("term = ''").groupBy("doc").agg(F.max("pos").cast("long").alias("n_words"))
    found = written(occurrences(postings, phrases), "occurrences")
    before = Window.partitionBy("doc").orderBy("start", "end")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    spans = found.select("doc", "start", (F.col("start") + F.col("length")).alias("end")).distinct()
    fresh = F.greatest(F.col("end") - F.greatest("start", F.coalesce(reached, F.lit(0))), F.lit(0))
    hits = spans.withColumn("fresh", fresh).groupBy("doc").agg(F.sum("fresh").alias("n_hit"))
    named = found.select("doc", "window").distinct().join(windows.select("window", "item"), "window")
    hit_items = named.groupBy("doc").agg(F.sort_array(F.collect_set("item")).alias("items"))
    hit_docs = written(hits.join(hit_items, "doc"), "hit_documents")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return lengths.join(hit_docs, "doc", "left").select(
        F.col("doc").alias(id_column), "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit * HIT_PART >= F.col("n_words"))).alias("contaminated"),
    )


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in passages of benchmark items, and in which items."""
    found = contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated"
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of which less than the tolerated share is benchmark text."""
    found = contamination(docs, read(spark, data_dir, "benchmark"))
    return docs.join(written(found.where("contaminated").select("doc_id"), "contaminated"), "doc_id", "left_anti").select(*docs.columns)
