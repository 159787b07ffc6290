"""The change log as a stream: pending keys and delta refreshes kept current.

Both jobs read the log with Structured Streaming from files, checkpoint their
progress, and write idempotently per micro-batch (output folders are named by
batch id and overwritten on replay), so a stop and restart loses nothing and
repeats nothing.  Events carry no time, so there are no watermarks: the state
is the set of dirty keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadsieve import constants as C
from threadsieve.operators.changes import enqueue_changes
from threadsieve.plans.index import active_main_state, refresh_delta

LOG_SCHEMA = "seq bigint, contenttypeid bigint, primaryid bigint, op string"


def log_stream(spark: SparkSession, folder: str, pattern: str = "*", files_per_batch: int | None = None) -> DataFrame:
    """The change log files under ``folder`` whose names match ``pattern``, as a stream; ``folder`` may hold wildcards."""
    reader = spark.readStream.schema(LOG_SCHEMA).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder).select(*[c.split()[0] for c in LOG_SCHEMA.split(", ")])


def stream_pending_keys(spark: SparkSession, log_folder: str, out_path: str, checkpoint: str,
                        pattern: str = "*", files_per_batch: int | None = None, available_now: bool = True):
    """Keep (contenttypeid, primaryid, last_seq) current: a stateful max per key.

    Each batch writes only the keys whose max changed (update mode) to
    ``out_path/batch=<id>``; the current set is the max over those folders.
    """
    log = log_stream(spark, log_folder, pattern, files_per_batch)
    accepted = log.where(F.col("primaryid").isNotNull() & F.col("contenttypeid").isin(list(C.QUEUED_TYPES)))
    state = accepted.groupBy("contenttypeid", "primaryid").agg(F.max("seq").alias("last_seq"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    writer = state.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def read_pending_keys(spark: SparkSession, out_path: str) -> DataFrame:
    """The pending-key set as of the last completed batch."""
    updates = spark.read.parquet(out_path)
    return (updates.groupBy(F.col("contenttypeid").cast("bigint").alias("contenttypeid"),
                            F.col("primaryid").cast("bigint").alias("primaryid"))
            .agg(F.max("last_seq").cast("bigint").alias("last_seq")))


def stream_refresh(spark: SparkSession, tables, log_folder: str, root: str, checkpoint: str, cutoff: int = 0,
                   pattern: str = "*", files_per_batch: int | None = None, available_now: bool = True,
                   every_type: bool = False):
    """Refresh the delta every batch: log rows are appended to ``root/log/batch=<id>``,
    then a delta version named by the batch is rebuilt from the rows after the
    active main version's cutoff, with that version's marks.  A rebuild of main
    under ``root`` is thus taken up by the next batch; ``cutoff`` only serves
    until there is one.  ``every_type`` refreshes more than posts.
    """
    log = log_stream(spark, log_folder, pattern, files_per_batch)

    def refresh_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/log/batch={batch_id}")
        since, marks = active_main_state(spark, root) or (cutoff, None)
        seen = spark.read.parquet(f"{root}/log").where((F.col("batch") <= batch_id) & (F.col("seq") > since))
        refresh_delta(tables, seen.drop("batch"), root, cutoff=since, marks=marks, version=f"c{since:020d}-b{batch_id:012d}",
                      every_type=every_type)

    writer = log.writeStream.option("checkpointLocation", checkpoint).foreachBatch(refresh_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()
