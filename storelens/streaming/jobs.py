"""Structured Streaming jobs: live tenant figures and continuous upload loading.

All three jobs read Parquet files as they land in a folder and keep their
progress in a checkpoint folder, so a stopped job resumes where it left off.

* Tenant headline figures and monthly revenue use Spark's own streaming
  aggregation state (no watermark: late rows for old months still update
  their month). Exact distinct customers come from a second query that keeps
  each (tenant, customer) once with ``dropDuplicates`` and counts them.
  Updated groups are appended with their batch id; the current value of a
  group is its row from the latest batch, so a replayed batch changes nothing.
* Upload loading stages arriving CSV lines and loads every upload of which all
  three files have been seen, through the same code as the batch loader. The
  ledger it writes keeps a restart from loading anything twice; lines that
  arrive later replace the upload's rows by those of all its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.columns import money_sum, month_text
from storelens.functions.lineage import stored
from storelens.sources import ingest
from storelens.sources.store import ORDER_LINES_SCHEMA, UPLOAD_LINES_SCHEMA, Store
from storelens.sources.uploads import FILES


def _active(stream: DataFrame, datasets: DataFrame) -> DataFrame:
    active = datasets.where(~F.coalesce(F.col("is_deleted"), F.lit(False))).select(
        "business_id", F.col("id").alias("dataset_id"))
    return stream.join(active, ["business_id", "dataset_id"], "left_semi")


def _append_batches(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(path)
    return write


def _latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest emitted row of each group (the update from the latest batch)."""
    rows = spark.read.parquet(path)
    value_cols = [c for c in rows.columns if c not in keys and c != "batch_id"]
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), "batch_id").alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def _lines_stream(spark: SparkSession, source_dir: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(ORDER_LINES_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def start_tenant_kpis(spark: SparkSession, source_dir: str, datasets: DataFrame, state_dir: str,
                      trigger: dict | None = None, max_files: int | None = None) -> list:
    """Start the two queries behind live tenant figures; returns their handles."""
    lines = _active(_lines_stream(spark, source_dir, max_files), datasets)
    trigger = trigger or {"availableNow": True}
    totals = (lines.groupBy("business_id")
              .agg(money_sum(F.col("total_amount")).alias("revenue"), F.count(F.lit(1)).alias("orders")))
    customers = (lines.select("business_id", "user_id").dropDuplicates(["business_id", "user_id"])
                 .groupBy("business_id").agg(F.count(F.lit(1)).alias("customers")))
    q1 = (totals.writeStream.outputMode("update").trigger(**trigger)
          .option("checkpointLocation", f"{state_dir}/checkpoints/totals")
          .foreachBatch(_append_batches(f"{state_dir}/totals")).start())
    q2 = (customers.writeStream.outputMode("update").trigger(**trigger)
          .option("checkpointLocation", f"{state_dir}/checkpoints/customers")
          .foreachBatch(_append_batches(f"{state_dir}/customers")).start())
    return [q1, q2]


def tenant_kpis_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current figures per tenant from the live state."""
    t = _latest(spark, f"{state_dir}/totals", ["business_id"])
    c = _latest(spark, f"{state_dir}/customers", ["business_id"])
    return (t.join(c, "business_id", "left")
            .select("business_id", F.col("revenue").cast("decimal(28,4)").alias("revenue"),
                    F.col("orders").cast("long"),
                    F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
                    (F.col("revenue").cast("double") / F.col("orders")).alias("avg_order"))
            .orderBy("business_id"))


def streaming_tenant_kpis(spark: SparkSession, source_dir: str, store_dir: str, state_dir: str,
                          max_files: int | None = None) -> DataFrame:
    """Process every order-line file that has landed, then return the figures."""
    datasets = Store.open(spark, store_dir).datasets
    for q in start_tenant_kpis(spark, source_dir, datasets, state_dir, max_files=max_files):
        q.awaitTermination()
    return tenant_kpis_result(spark, state_dir)


def start_monthly_revenue(spark: SparkSession, source_dir: str, datasets: DataFrame, state_dir: str,
                          trigger: dict | None = None, max_files: int | None = None):
    """Start the monthly revenue query; changed months are emitted every batch."""
    lines = _active(_lines_stream(spark, source_dir, max_files), datasets)
    monthly = (lines.groupBy("business_id", month_text(F.col("order_date")).alias("month"))
               .agg(money_sum(F.col("total_amount")).alias("total_revenue")))
    return (monthly.writeStream.outputMode("update").trigger(**(trigger or {"availableNow": True}))
            .option("checkpointLocation", f"{state_dir}/checkpoints/monthly")
            .foreachBatch(_append_batches(f"{state_dir}/monthly")).start())


def monthly_revenue_result(spark: SparkSession, state_dir: str) -> DataFrame:
    m = _latest(spark, f"{state_dir}/monthly", ["business_id", "month"])
    return m.select("business_id", "month", F.col("total_revenue").cast("decimal(28,4)")) \
        .orderBy("business_id", "month")


def streaming_monthly_revenue(spark: SparkSession, source_dir: str, store_dir: str, state_dir: str,
                              max_files: int | None = None) -> DataFrame:
    """Process every landed order-line file, then return revenue per tenant and month."""
    datasets = Store.open(spark, store_dir).datasets
    start_monthly_revenue(spark, source_dir, datasets, state_dir, max_files=max_files).awaitTermination()
    return monthly_revenue_result(spark, state_dir)


def _load_complete_uploads(store_dir: str, staging: str):
    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("append").partitionBy("upload_id").parquet(staging)
        # The ids of one batch, at most one per arrived file part, choose the staged folders to read.
        touched = [r[0] for r in batch.select("upload_id").distinct().collect()]
        # Gathered once: staged lines lie in many small files.
        lines = stored(spark.read.schema(UPLOAD_LINES_SCHEMA).parquet(staging).where(F.col("upload_id").isin(touched))
                       .dropDuplicates(["upload_id", "file", "line_no"]))
        complete = (lines.groupBy("upload_id").agg(F.count_distinct("file").alias("_files"))
                    .where(F.col("_files") == len(FILES)).select("upload_id"))
        store = Store.open(spark, store_dir)
        requests = store.upload_requests.join(complete, "upload_id", "left_semi")
        if not requests.isEmpty():
            ingest.load_uploads(store, requests, lines)
    return load


def start_upload_stream(spark: SparkSession, arrivals_dir: str, store_dir: str, state_dir: str,
                        trigger: dict | None = None, max_files: int | None = None):
    """Start loading uploads whose files land in ``arrivals_dir`` into a writable store."""
    reader = spark.readStream.schema(UPLOAD_LINES_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    lines = reader.parquet(arrivals_dir)
    return (lines.writeStream.trigger(**(trigger or {"availableNow": True}))
            .option("checkpointLocation", f"{state_dir}/checkpoints/uploads")
            .foreachBatch(_load_complete_uploads(store_dir, f"{state_dir}/staged_lines")).start())


def upload_stream_ingest(spark: SparkSession, arrivals_dir: str, store_dir: str, state_dir: str,
                         max_files: int | None = None) -> DataFrame:
    """Load every upload whose files have landed, once, and return all recorded outcomes."""
    start_upload_stream(spark, arrivals_dir, store_dir, state_dir, max_files=max_files).awaitTermination()
    return ingest.upload_results(spark, store_dir)

