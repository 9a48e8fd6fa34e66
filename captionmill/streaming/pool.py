"""Incremental updates of the URL pool as metadata shards arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp

from captionmill.operators.grouping import first_per_key
from captionmill.operators.pool import SOURCE_ORDER, drop_blank_urls
from captionmill.streaming.job import StreamJob


class UrlPoolStream(StreamJob):
    """Upserts each raw URL's first position and count into ``pool``; appends new URLs to ``work_list`` exactly once."""

    keeps_state = True

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.pool = self._table(
            "pool",
            "url string, shard string, row_no bigint, occurrences bigint",
            keys=["url"],
        )
        self.work_list = self._table("work_list", "url string")

    def transform(self, source: DataFrame) -> DataFrame:
        # In a stream this is the micro-batch time, which is checkpointed and stays the same if the batch is replayed.
        batch_time = current_timestamp()
        incoming = drop_blank_urls(source).select(
            "url", *SOURCE_ORDER, batch_time.alias("seen")
        )
        updates = first_per_key(
            incoming,
            ["url"],
            SOURCE_ORDER,
            count("*").alias("occurrences"),
            F.min("seen").alias("first_seen"),
        )
        return updates.withColumn("is_new", col("first_seen") == batch_time)

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        self.pool.write(batch_df, batch_id)
        self.work_list.write(batch_df.filter("is_new"), batch_id)

    def result(self) -> DataFrame:
        return self.pool.read()
