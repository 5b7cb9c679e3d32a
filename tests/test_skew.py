"""Hot keys: one patient or one encounter holding a third of the rows.

Broadcast joins are switched off and the skew thresholds lowered so the
small test tables behave like large ones; the joins must then be split by
adaptive execution, and the results must not change.
"""

import contextlib

from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortframe.operators import cohort as co
from cohortframe.sources.tables import Tables

AT_SCALE = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextlib.contextmanager
def settings(spark, conf):
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _rows(rows):
    return sorted(tuple(str(v) for v in r) for r in rows)


def _split_skewed(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "skew=true" in plan and "AQEShuffleRead skewed" in plan


def test_hot_patient_join_is_split_and_exact(spark, sf001):
    t = Tables(spark, sf001)
    hot = t.persons.select("record_no").orderBy("record_no").first()[0]
    # Input spread over several map tasks, as a large table would be; a third of visits on one patient.
    visits = t.visits.repartition(8).withColumn(
        "record_no", F.when(F.col("encounter_id") % 3 == 0, F.lit(hot)).otherwise(F.col("record_no"))
    )
    expected = _rows(co.emergency_cohort(visits, t.persons, t.demographics, t.dx_categories).collect())
    with settings(spark, AT_SCALE):
        df = co.emergency_cohort(visits, t.persons, t.demographics, t.dx_categories)
        got = _rows(df.collect())
        assert _split_skewed(df)
    assert got == expected


def test_hot_encounter_merge_is_split_and_exact(spark, sf001):
    base = spark.range(6000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("encounter_id"),
        F.concat(F.lit("P"), (F.col("id") % 50).cast("string")).alias("person_id"),
        F.lit("Female").alias("gender"), F.lit(None).cast("string").alias("ethnicity"),
        F.lit("White").alias("race"), F.lit(None).cast("date").alias("birth_date"),
        F.lit(None).cast("date").alias("contact_date"), F.lit(None).cast("string").alias("category"),
        (F.col("id") % 2).cast("int").alias("admission"), ((F.col("id") + 1) % 2).cast("int").alias("ed"),
        F.lit("S").alias("school"),
    ).repartition(8)
    w = Window.partitionBy("encounter_id")
    reference = (
        base.withColumn("_a", F.max("admission").over(w)).withColumn("_e", F.max("ed").over(w))
        .where(F.col("admission") == F.col("_a")).withColumn("ed", F.col("_e"))
        .withColumn("race", co.recode_race(F.col("ethnicity"), F.col("race")))
        .select(*co.MERGED_COLUMNS)
    )
    expected = _rows(reference.collect())
    with settings(spark, AT_SCALE):
        df = co.merge_encounters(base)
        got = _rows(df.collect())
        assert _split_skewed(df)
    assert got == expected
