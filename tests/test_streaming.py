"""Streaming jobs across a stop and restart, and keyed upserts in any batch split."""

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortframe.plans import study
from cohortframe.session import run_folder
from cohortframe.sources.tables import SCHEMAS, Tables, read_table
from cohortframe.streaming import feed
from cohortframe.streaming.upsert import KeyedTable, merge_latest, start_upsert_stream


def _land(df, parts):
    """Split a small test table into ``parts`` load-time windows, in load order."""
    ordered = df.withColumn("_w", F.ntile(parts).over(Window.orderBy("loaded_at")))
    return [ordered.where(F.col("_w") == i + 1).drop("_w") for i in range(parts)]


def _rows(df):
    return sorted((tuple(str(v) for v in r) for r in df.collect()))


def test_cohort_stream_survives_restart(spark, odd_dir):
    t = Tables(spark, odd_dir)
    windows = _land(t.visits, 3)
    out = run_folder(spark, "test_cohort_stream")
    landing, sink, ckpt = f"{out}/landing", f"{out}/table", f"{out}/checkpoint"
    windows[0].write.mode("append").parquet(landing)
    q = feed.start_emergency_cohort(feed.read_feed(spark, landing), t.persons, t.demographics, t.dx_categories, sink, ckpt)
    q.awaitTermination()
    for w in windows[1:]:
        w.write.mode("append").parquet(landing)
    q = feed.start_emergency_cohort(
        feed.read_feed(spark, landing, max_files_per_trigger=1), t.persons, t.demographics, t.dx_categories, sink, ckpt
    )
    q.awaitTermination()
    got = spark.read.parquet(sink).select(*study.emergency_cohort(spark, odd_dir).columns)
    assert _rows(got) == _rows(study.emergency_cohort(spark, odd_dir))


def test_dedup_and_monthly_streams_match_batch(spark, odd_dir):
    t = Tables(spark, odd_dir)
    out = run_folder(spark, "test_state_streams")
    landing = f"{out}/landing"
    windows = _land(t.visits, 3)
    windows[0].write.mode("append").parquet(landing)
    for step in range(2):
        q1 = feed.start_dedup(feed.read_feed(spark, landing, max_files_per_trigger=1), f"{out}/dedup", f"{out}/c1")
        q1.awaitTermination()
        q2 = feed.start_monthly_counts(
            feed.read_feed(spark, landing, max_files_per_trigger=1), t.persons, t.demographics, t.dx_categories,
            f"{out}/monthly", f"{out}/c2", table_dir=f"{out}/months",
        )
        q2.awaitTermination()
        if step == 0:
            for w in windows[1:]:
                w.write.mode("append").parquet(landing)
    rec = feed.RECORD
    batch = t.visits.groupBy(*rec).agg(F.min("loaded_at").alias("first_loaded_at"), F.count(F.lit(1)).alias("copies"))
    assert _rows(feed.read_dedup(spark, f"{out}/dedup")) == _rows(batch)
    ed = study.emergency_cohort(spark, odd_dir)
    monthly = ed.groupBy(F.trunc("contact_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("person_id").alias("patients")
    )
    assert _rows(feed.read_monthly_counts(spark, f"{out}/monthly")) == _rows(monthly)
    assert _rows(feed.read_monthly_table(spark, f"{out}/months")) == _rows(monthly)
    again = feed.start_monthly_counts(  # counts anew, from the first load on
        feed.read_feed(spark, landing, max_files_per_trigger=1), t.persons, t.demographics, t.dx_categories,
        f"{out}/monthly", f"{out}/c3", table_dir=f"{out}/months",
    )
    again.awaitTermination()
    assert _rows(feed.read_monthly_table(spark, f"{out}/months")) == _rows(monthly)


def test_a_micro_batch_adds_one_file_to_a_month(spark, odd_dir):
    t = Tables(spark, odd_dir)
    out = run_folder(spark, "test_month_files")
    t.visits.coalesce(1).write.parquet(f"{out}/landing")
    stream = feed.read_feed(spark, f"{out}/landing")
    feed.start_monthly_counts(stream, t.persons, t.demographics, t.dx_categories, f"{out}/monthly", f"{out}/checkpoint").awaitTermination()
    months = [f.rsplit("/", 2)[1] for f in spark.read.parquet(f"{out}/monthly").inputFiles()]
    assert months and len(months) == len(set(months))


def test_upsert_any_split_and_rerun(spark, odd_dir):
    visits = read_table(spark, odd_dir, "visits")
    expected = _rows(merge_latest(visits, ["encounter_id"], "loaded_at"))
    splits = [visits.randomSplit([1.0, 1.0, 1.0], seed=s) for s in (1, 2)]
    for parts in splits + [list(reversed(splits[0]))]:
        table = KeyedTable(spark, run_folder(spark, "test_upsert"), SCHEMAS["visits"], ["encounter_id"], "loaded_at")
        for p in parts:
            table.append(p)
        assert _rows(table.read()) == expected
        table.append(parts[0])
        assert _rows(table.read()) == expected


def test_stop_and_compaction(spark):
    """Loads made up for the test; the second one stops half-way and runs again."""
    schema = T.StructType.fromDDL("id long, value string, loaded int")
    table = KeyedTable(spark, run_folder(spark, "test_keyed"), schema, ["id"], "loaded")

    def load(*rows):
        return spark.createDataFrame(rows, schema)

    table.append(load((1, "a", 1), (2, "b", 1), (None, "n", 1), (1, "a", 1)))
    second = [(1, "c", 2), (2, "old", 0), (3, "d", 2), (3, "e", 2)]
    table.append(load(*second[:2]))
    table.append(load(*second))
    expected = _rows(load((1, "c", 2), (2, "b", 1), (None, "n", 1), (3, "d", 2), (3, "e", 2)))
    assert _rows(table.read()) == expected
    smaller = table.compacted(run_folder(spark, "test_keyed"))
    assert spark.read.parquet(smaller.folder).count() == 5
    smaller.append(load(*second))
    assert _rows(smaller.read()) == expected
    smaller.append(load((1, "f", 3)))
    assert [r.value for r in smaller.read().where("id = 1").collect()] == ["f"]


def test_upsert_stream_of_stays(spark, odd_dir):
    stays = read_table(spark, odd_dir, "stays")
    out = run_folder(spark, "test_upsert_stream")
    for w in _land(stays, 3):
        w.write.mode("append").parquet(f"{out}/landing")
    table = KeyedTable(spark, f"{out}/table", SCHEMAS["stays"], ["encounter_id", "unit"], "loaded_at")
    source = feed.read_feed(spark, f"{out}/landing", "stays", max_files_per_trigger=1)
    start_upsert_stream(source, table, f"{out}/checkpoint").awaitTermination()
    start_upsert_stream(source, table, f"{out}/new_checkpoint").awaitTermination()  # every load comes again
    assert _rows(table.read()) == _rows(merge_latest(stays, ["encounter_id", "unit"], "loaded_at"))
