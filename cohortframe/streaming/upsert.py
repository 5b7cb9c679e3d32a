"""Keyed tables that merge each load of an extract, the latest load winning.

Loads are appended as they come. Readers take, for each key, the rows of the
latest load time, so a load that is appended again after a stop changes
nothing, and loads may come in any order. Now and then the table is compacted:
its latest rows are written as a new table, to which later loads go.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortframe.operators.relational import keep_group_max


def merge_latest(rows: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Per key (nulls equal) the rows with the greatest ``order_col``; exact repeats once."""
    return keep_group_max(rows, keys, order_col, null_safe=True).distinct()


@dataclass(frozen=True)
class KeyedTable:
    """A folder of loads with one ``schema``, keyed by ``keys``; the greatest ``order_col`` wins."""

    spark: SparkSession
    folder: str
    schema: T.StructType
    keys: Sequence[str]
    order_col: str

    def append(self, load: DataFrame) -> None:
        load.select(*self.schema.fieldNames()).write.mode("append").parquet(self.folder)

    def read(self) -> DataFrame:
        """The latest rows of every key; distinct rows that tie all stay."""
        return merge_latest(self.spark.read.schema(self.schema).parquet(self.folder), self.keys, self.order_col)

    def compacted(self, folder: str) -> KeyedTable:
        """A new table in ``folder`` with only the latest rows of this one.

        A load appended to this table meanwhile can be appended to the new one
        as well, whether or not the compaction has seen it.
        """
        self.read().write.parquet(folder)
        return KeyedTable(self.spark, folder, self.schema, self.keys, self.order_col)


def start_upsert_stream(
    source: DataFrame, table: KeyedTable, checkpoint_dir: str, available_now: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Append every micro-batch of a feed stream to ``table``; one that is replayed after a failure changes nothing."""
    table.append(table.spark.createDataFrame([], table.schema))  # so that the table can be read before its first load
    w = source.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(lambda batch, _: table.append(batch))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()
