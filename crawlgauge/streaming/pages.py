"""A topic's pages, bucketed by file so that each micro-batch reads only the buckets it needs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlgauge.functions.urls import sibling_path
from crawlgauge.operators.selection import PAGE_KEY
from crawlgauge.sources.workspace import new_temp_path

# Number of hash buckets for file paths. This bounds the size of each micro-batch's IN list.
N_BUCKETS = 1 << 16
ROW_GROUP_BYTES = 4 << 20


class PagesByFile:
    """Lookup table of distinct index pages, stored as Parquet sorted by WET file bucket."""

    def __init__(self, index_df: DataFrame) -> None:
        temp_dir = new_temp_path(index_df.sparkSession)
        pages_df = (
            index_df.select(*PAGE_KEY)
            .distinct()
            .withColumn("path", sibling_path(F.col("warc_filename"), "wet"))
            .withColumn("bucket", _bucket())
        )
        sorted_df = pages_df.repartitionByRange("bucket", "url").sortWithinPartitions(
            "bucket"
        )
        sorted_df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(temp_dir)
        self._pages = index_df.sparkSession.read.schema(pages_df.schema).parquet(
            temp_dir
        )

    def of(self, batch_df: DataFrame) -> DataFrame:
        """Return the pages, with their ``path``, that share a bucket with any path in the batch."""
        buckets = [
            str(bucket) for (bucket,) in batch_df.select(_bucket()).distinct().collect()
        ]
        return self._pages.filter(f"bucket IN ({', '.join(buckets) or 'NULL'})").drop(
            "bucket"
        )


def _bucket() -> Column:
    return F.pmod(F.hash("path"), F.lit(N_BUCKETS))
