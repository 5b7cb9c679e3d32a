"""What the text operators read and write, on rows made up for the tests."""

import os
import tempfile
import time
from glob import glob


def shuffled_files():
    roots = os.environ.get("SPARK_LOCAL_DIRS", tempfile.gettempdir()).split(",")
    return {f for root in roots for f in glob(f"{root}/blockmgr-*/*/shuffle_*.data")}


def test_written_table_leaves_no_shuffle_files(spark, tmp_path):
    from cohortframe.llm.inputs import FREE_SHUFFLES, written

    counts = spark.range(10_000).selectExpr("id % 1000 as k").groupBy("k").count()
    before, setting = shuffled_files(), spark.conf.get(FREE_SHUFFLES)
    table = written(counts, "counts")
    for _ in range(50):  # files are removed in the background
        if not (left := shuffled_files() - before):
            break
        time.sleep(0.2)
    assert not left and table.count() == 1000
    assert spark.conf.get(FREE_SHUFFLES) == setting

    before = shuffled_files()
    counts.write.parquet(f"{tmp_path}/counts")  # the same without the helper, so that the test looks in the right folder
    assert shuffled_files() - before
