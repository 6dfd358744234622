"""Running revenue totals per property and accounting month as revenue lines arrive.

The stream drops exact redeliveries with Spark's streaming deduplication (keyed by a
SHA-256 digest of the whole row, so the state holds 32 bytes per distinct row rather
than the row) and keeps the totals in Spark's aggregation state. Both states live in
the checkpoint, so a restart neither loses nor repeats rows. No watermark is used:
lines may arrive in any order, and a late line must still count.

Each micro-batch writes the groups it changed, with their new totals, to a folder
named by its batch id. A replayed batch rewrites the same folder with the same rows.
The current totals are, per group, the row of the highest batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wellbooks.functions import norm, row_digest
from wellbooks.session import fresh_run_dir
from wellbooks.sources import stream_path, table_path

TOTAL_COLUMNS = ["prop_no", "acctg_mth", "gross", "volume", "lines"]


def monthly_totals(lines: DataFrame) -> DataFrame:
    """Totals per property and accounting month over distinct rows; works on a batch
    or a streaming DataFrame."""
    distinct = lines.withColumn("_digest", row_digest(lines)).dropDuplicates(["_digest"])
    return (distinct.groupBy(norm("prop_no").alias("prop_no"), "acctg_mth")
            .agg(F.sum("act_ownr_grs_amt").cast("decimal(23,2)").alias("gross"),
                 F.sum("act_ownr_grs_vol").cast("decimal(23,2)").alias("volume"),
                 F.count(F.lit(1)).alias("lines")))


def start_totals_stream(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Stream the revenue line files under ``source`` into ``out_dir``/updates.

    A batch takes all files that wait, or at most ``files_per_batch`` of them.
    """
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.parquet(stream_path(source))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/updates/batch_id={batch_id}")

    writer = (monthly_totals(lines).writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", f"{out_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per group, the totals written by the latest batch that changed it."""
    updates = spark.read.parquet(f"{out_dir}/updates")
    return (updates.groupBy("prop_no", "acctg_mth")
            .agg(F.max(F.struct("batch_id", "gross", "volume", "lines")).alias("_l"))
            .select("prop_no", "acctg_mth", "_l.gross", "_l.volume", "_l.lines"))


def run_revenue_stream_monthly_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the revenue line table to the end and return the final totals."""
    out = out_dir or fresh_run_dir(spark, "revenue_stream_monthly_totals")
    query = start_totals_stream(spark, table_path(data_dir, "revenue_line"), out)
    query.awaitTermination()
    return current_totals(spark, out)


REVENUE_STREAM_MONTHLY_TOTALS_SQL = """
SELECT upper(trim(prop_no)) AS prop_no, acctg_mth, CAST(SUM(act_ownr_grs_amt) AS DECIMAL(23,2)) AS gross,
       CAST(SUM(act_ownr_grs_vol) AS DECIMAL(23,2)) AS volume, COUNT(*) AS lines
FROM (SELECT DISTINCT * FROM revenue_line) GROUP BY 1, 2
"""

