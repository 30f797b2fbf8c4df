"""Load landing files as a file stream, each file once.

The landing folder is read as a stream of CSV files, of which those that a
batch load would take are kept.  Each micro-batch is loaded like a batch load:
its records are numbered per file, typed, split into accepted rows and
quarantined rows, and written with the log of its files.  A micro-batch takes
the next free batch id and records it with its file list before writing, so it
never meets another load's rows.  When it runs again after a failure it finds
that record and rewrites the same folders.  Files already in the load log under
another batch are skipped, so every file is loaded exactly once.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.config import LOAD_BATCH_ID, STAGED_FILE_PATTERN
from larder.plans.ingest import LoadState, load_log, load_plan, next_batch_id, plan_batch, write_batch
from larder.schemas import PRODUCT_FIELDS
from larder.session import materialize
from larder.sources import landing


# Files taken per micro-batch: enough to keep every core busy, few enough to bound a batch.
FILES_PER_BATCH = 1000


def batch_size(files: int, batches: int = 8, least: int = 4) -> int:
    """Files per micro-batch that load a backlog of ``files`` in about ``batches`` steps.

    Each micro-batch has a fixed cost, so their number shouldn't follow the backlog; only a backlog
    of many times ``FILES_PER_BATCH`` takes more of them.
    """
    return min(FILES_PER_BATCH, max(least, -(-files // batches)))


def landing_stream(spark: SparkSession, landing_root: str, files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Records of new landing files, with their file and scan position."""
    reader = (spark.readStream.schema(landing.RECORD_SCHEMA).options(**landing.READ_OPTIONS)
              .option("header", "false").option("recursiveFileLookup", "true"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.csv(landing_root).select("*", F.col("_metadata.file_path").alias("__file"))


def load_micro_batch(batch: DataFrame, owner: str, landing_root: str, state: LoadState,
                     seed_log: DataFrame | None, pattern: str, loaded_at: datetime | None,
                     first_batch_id: int = LOAD_BATCH_ID) -> None:
    """Load one micro-batch; ``owner`` names the stream and the micro-batch in the load plan."""
    spark = batch.sparkSession
    planned = load_plan(spark, state).where(F.col("owner") == owner).select("batch_id").first()
    batch_id = planned[0] if planned else next_batch_id(spark, state, seed_log, first_batch_id)
    scanned = batch.select("*", F.monotonically_increasing_id().alias("__scan_pos"))
    w = Window.partitionBy("__file").orderBy("__scan_pos")
    values = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in PRODUCT_FIELDS]
    records = scanned.select(landing.scanned_path(F.col("__file"), landing_root).alias("path"),
                             F.row_number().over(w).cast("long").alias("record_index"), *values)
    records = records.where(F.col("path").rlike(f"^(?:{pattern})$"))
    done_elsewhere = (load_log(spark, state, seed_log).where(F.col("batch_id") != batch_id)
                      .select("path"))
    # the files and their accepted and rejected rows come from one parse
    records = materialize(records.join(done_elsewhere, "path", "left_anti"), "batch-records")
    if not records.take(1):
        return
    files = records.select("path").distinct()
    if not planned:
        plan_batch(files, state, batch_id, owner)
    typed = landing.tolerant_types(landing.data_records(records))
    write_batch(typed, state, batch_id, files, loaded_at or datetime.now(timezone.utc))


def start_load(spark: SparkSession, landing_root: str, state: LoadState, checkpoint_dir: str,
               seed_log: DataFrame | None = None, first_batch_id: int = LOAD_BATCH_ID,
               pattern: str = STAGED_FILE_PATTERN, files_per_batch: int | None = FILES_PER_BATCH,
               available_now: bool = True, loaded_at: datetime | None = None) -> StreamingQuery:
    """Start the loading query; with ``available_now`` it stops once every file is loaded."""
    def each(batch: DataFrame, epoch: int) -> None:
        load_micro_batch(batch, f"{checkpoint_dir}#{epoch}", landing_root, state, seed_log, pattern, loaded_at,
                         first_batch_id)

    writer = (landing_stream(spark, landing_root, files_per_batch).writeStream
              .foreachBatch(each).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
