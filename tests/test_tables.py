"""How table scans are dealt to the cores, over made-up messages."""

from datetime import datetime

from pyspark.sql import functions as F

from logflow.schema import MESSAGES
from logflow.sources.tables import read_table


def test_all_cores_get_rows_of_one_large_row_group(spark, scratch):
    rows = [(i, datetime(2024, 1, 1), "s", f"text {i * i}") for i in range(2000)]
    spark.createDataFrame(rows, MESSAGES).coalesce(1).write.parquet(f"{scratch}/messages.parquet")
    sizes = {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.files.openCostInBytes": "1000"}
    before = {key: spark.conf.get(key) for key in sizes}
    try:
        for key, value in sizes.items():
            spark.conf.set(key, value)
        # By its bytes the file makes more splits than there are cores, but only one of them has rows.
        messages = read_table(spark, scratch, "messages")
        shares = messages.groupBy(F.spark_partition_id()).count().collect()
        assert messages.count() == 2000
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(shares) == spark.sparkContext.defaultParallelism
    assert max(share["count"] for share in shares) < 1000
