"""An archive of export records by source and business month, to which late files only add."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.sinks.tables import PART, Write, read_rows, table_exists, write_together


def archive_files(spark: SparkSession, records: DataFrame, files: DataFrame, archive: str, archived: str) -> list[int]:
    """Add the records of all ``files`` that are not archived yet.

    ``records`` need a ``path``, and ``files`` are rows of the delivery manifest. The archive has a part
    for each source and calendar month of the business day. Rows are added as new files in the parts they
    belong to, and no stored file is touched. The table ``archived`` lists the files taken. It changes in the
    same commit, so a run that fails changes nothing, and repeating one adds nothing.
    Returns the numbers of records and files added.
    """
    if table_exists(spark, archived):
        files = files.join(read_rows(spark, archived).select("path"), "path", "left_anti")
    day = files.select("path", "source", F.trunc("export_date", "month").alias("month"), "delivered_at")
    rows = records.join(day, "path").withColumn(PART, F.concat_ws("-", "source", F.date_format("month", "yyyy-MM")))
    return write_together(
        spark, [Write(rows.hint("rebalance", PART), archive, "parts"), Write(files.select("path", "delivered_at"), archived, "append")]
    )


def archive_summary(archived_rows: DataFrame, late_from) -> DataFrame:
    """Files and records of each part, and how many records came in files delivered at ``late_from`` or later."""
    late = F.count_if(F.col("delivered_at") >= F.lit(late_from)).alias("late_records")
    per_file = archived_rows.groupBy("source", "month", "path").agg(F.count(F.lit(1)).alias("records"), late)
    return per_file.groupBy("source", "month").agg(
        F.count(F.lit(1)).alias("files"), F.sum("records").alias("records"), F.sum("late_records").alias("late_records")
    )
