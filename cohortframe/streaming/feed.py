"""Structured Streaming jobs over the emergency visit feed.

The feed lands as parquet files in a folder. Each job reads it as a stream,
keeps its progress in a checkpoint folder (so a restart neither loses nor
repeats rows) and writes to a sink folder. No watermark is set: the study
counts late records whatever their delay, so no state may be dropped.

Deduplication keeps no state: the stream appends every record once, and equal
records are grouped when the table is written. The monthly counts run a
streaming aggregation in update mode and append each micro-batch's changed
groups to a changelog; the months a batch touched are recounted from it and
appended to a month table, where the highest count wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortframe.config import DEFAULT, StudyParams
from cohortframe.operators import cohort as co
from cohortframe.sources.sinks import write_table_and_read
from cohortframe.sources.tables import SCHEMAS
from cohortframe.streaming.upsert import KeyedTable

RECORD = [
    "encounter_id", "record_no", "arrived_at", "discharged_at", "disposition", "site", "room",
    "dx_code", "dx_name",
]


def read_feed(
    spark: SparkSession, source_dir: str, table: str = "visits", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The landing folder of a feed as a streaming frame with the declared schema."""
    r = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(source_dir)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_emergency_cohort(
    visits_stream: DataFrame,
    persons: DataFrame,
    demographics: DataFrame,
    dx_categories: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    params: StudyParams = DEFAULT,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append the emergency cohort of each micro-batch to a parquet table.

    The batch operator is applied to the stream unchanged: visit filters are
    stateless and the registry joins are stream-static joins, so every
    arriving visit, late or not, is classified once. The file sink and its
    checkpoint make the output exactly-once across restarts.
    """
    cohort = co.emergency_cohort(visits_stream, persons, demographics, dx_categories, params)
    w = (
        cohort.writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    return _trigger(w, available_now, interval).start()


PATIENT_MONTHS = T.StructType(
    [
        T.StructField("person_id", T.StringType()),
        T.StructField("visits", T.LongType()),
        T.StructField("month", T.DateType()),
    ]
)
MONTHLY_COUNTS = T.StructType(
    [
        T.StructField("month", T.DateType()),
        T.StructField("visits", T.LongType()),
        T.StructField("patients", T.LongType()),
    ]
)


def monthly_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    """The month table: one row per month. Visits are only ever added, so the recount with most of them is the latest."""
    return KeyedTable(spark, table_dir, MONTHLY_COUNTS, ["month"], "visits")


def _month_totals(patient_months: DataFrame) -> DataFrame:
    latest = patient_months.groupBy("month", "person_id").agg(F.max("visits").alias("visits"))
    return latest.groupBy("month").agg(
        F.sum("visits").cast("bigint").alias("visits"), F.count(F.lit(1)).alias("patients")
    )


def start_monthly_counts(
    visits_stream: DataFrame,
    persons: DataFrame,
    demographics: DataFrame,
    dx_categories: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    params: StudyParams = DEFAULT,
    available_now: bool = True,
    interval: str = "1 minute",
    table_dir: str | None = None,
) -> StreamingQuery:
    """Running visits and patients per contact month, updated as late visits arrive.

    The stream's state holds one row per patient and month. Each micro-batch
    appends its changed (month, patient) counts to a changelog partitioned by
    month (a replayed batch appends the same counts again, which the maximum
    per patient and month absorbs); with
    ``table_dir``, the months the batch touched are then recounted from the
    changelog (partition-pruned to those months) and upserted into the month
    table, so a month already written is updated.
    """
    spark = visits_stream.sparkSession
    cohort = co.emergency_cohort(visits_stream, persons, demographics, dx_categories, params)
    per_patient = cohort.groupBy(
        F.trunc("contact_date", "month").alias("month"), "person_id"
    ).agg(F.count(F.lit(1)).alias("visits"))
    table = monthly_table(spark, table_dir) if table_dir else None

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            # Each month in one task, or every task would add a file to every month, all of which the driver lists.
            batch.repartition("month").write.mode("append").partitionBy("month").parquet(sink_dir)
            if table is None:
                return
            months = [r[0] for r in batch.select("month").distinct().collect()]
            if not months:
                return
            log = spark.read.schema(PATIENT_MONTHS).parquet(sink_dir)
            table.append(_month_totals(log.where(F.col("month").isin(months))))
        finally:
            batch.unpersist()

    w = per_patient.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    return _trigger(w, available_now, interval).start()


def read_monthly_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Compact the changelog: latest visits per (month, patient), then per month."""
    return _month_totals(spark.read.schema(PATIENT_MONTHS).parquet(sink_dir))


def read_monthly_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The maintained month table."""
    return monthly_table(spark, table_dir).read()


def start_dedup(
    visits_stream: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append every visit record to ``sink_dir`` once, across restarts; see :func:`read_dedup`."""
    w = (
        visits_stream.select(*RECORD, "loaded_at").writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(w, available_now, interval).start()


def write_dedup_table(spark: SparkSession, sink_dir: str, table_dir: str) -> DataFrame:
    """Write the deduplicated feed as a table and continue from it."""
    return write_table_and_read(read_dedup(spark, sink_dir), table_dir)


def read_dedup(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Each distinct visit record once, with its first load time and copy count.

    Records are equal when every column except the load time is equal (nulls
    equal, as grouping treats them).
    """
    rows = spark.read.schema(SCHEMAS["visits"]).parquet(sink_dir)
    return rows.groupBy(*RECORD).agg(F.min("loaded_at").alias("first_loaded_at"), F.count("*").alias("copies"))
