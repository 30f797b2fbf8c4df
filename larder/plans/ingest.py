"""Ingestion jobs: crawl pages into landing files, and load landing files into the raw table.

Both jobs are restartable.  The crawl lands the products of a run before it
commits the run's pages, and on start it first commits any run that landed
whole, so a stop between the two writes neither loses nor repeats a page.
The load first records which files a batch holds, then appends the batch to
its own partition of the raw table, and logs its files last.  A batch that has
a file list but no log rows was stopped on the way; the next load writes it
again as a whole.  A batch is taken back out by one row in the list of retracted
batches: from then on its rows and log entries are passed over, and its files
are new again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder import catalog
from larder.config import MAX_RECORDS_PER_FILE, STAGED_FILE_PATTERN
from larder.schemas import MANIFEST, PRODUCT_FIELDS, RAW_PRODUCTS, TEXT_FIELDS
from larder.session import materialize, new_work_dir
from larder.sources import landing
from larder.sources.fetch import recorded_fetch
from larder.sources.pages import flatten_products, is_json_object, products_array

PAGE = ["crawl_id", "page"]


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


# Crawl: pages -> landing files -> manifest.

PART = "product_part_no"
PAGES_SCHEMA = T.StructType([T.StructField("crawl_id", T.StringType()), T.StructField("page", T.LongType()),
                             T.StructField("products", T.IntegerType()), T.StructField("run_id", T.StringType())])
RUNS_SCHEMA = T.StructType([T.StructField("run_id", T.StringType()), T.StructField("committed_at", T.TimestampType())])


@dataclass
class CrawlState:
    """Where one crawl keeps its landing runs and the pages it committed.

    ``landing`` may lie in a landing area that other files arrive in as well.
    """
    root: str
    landing: str = ""

    def __post_init__(self) -> None:
        self.root = self.root.rstrip("/")
        self.landing = self.landing.rstrip("/") or f"{self.root}/landing"

    def run_dir(self, run_id: str) -> str:
        return f"{self.landing}/run={run_id}"


def committed_runs(spark: SparkSession, state: CrawlState) -> DataFrame:
    return _read_or_empty(spark, f"{state.root}/runs", RUNS_SCHEMA)


def manifest(spark: SparkSession, state: CrawlState, seed: DataFrame | None = None) -> DataFrame:
    """The committed pages: the seed manifest plus the pages of this state's committed runs."""
    own = (_read_or_empty(spark, f"{state.root}/pages", PAGES_SCHEMA)
           .join(committed_runs(spark, state), "run_id").select(*MANIFEST.fieldNames()))
    return own if seed is None else seed.select(*MANIFEST.fieldNames()).unionByName(own)


def commit_run(spark: SparkSession, state: CrawlState, run_id: str, committed_at: datetime) -> None:
    """Commit all pages of a run at once: one row in one file."""
    (spark.createDataFrame([(run_id, committed_at)], RUNS_SCHEMA).coalesce(1)
     .write.mode("append").parquet(f"{state.root}/runs"))


def recover_commits(spark: SparkSession, state: CrawlState, committed_at: datetime) -> None:
    """Commit the runs that landed all their products but stopped before their commit.

    A run that stopped earlier is never committed: its pages stay pending and its files are not loaded.
    """
    open_runs = (_read_or_empty(spark, f"{state.root}/pages", PAGES_SCHEMA)
                 .join(committed_runs(spark, state), "run_id", "left_anti")
                 .groupBy("run_id").agg(F.sum("products").alias("products")).collect())
    for run in open_runs:
        if _landed_records(spark, state.run_dir(run["run_id"])).count() == run["products"]:
            commit_run(spark, state, run["run_id"], committed_at)


def run_crawl(spark: SparkSession, requested: DataFrame, fetch: Callable[[DataFrame], DataFrame],
              state: CrawlState, seed_manifest: DataFrame | None = None,
              run_id: str | None = None, committed_at: datetime | None = None,
              max_records: int = MAX_RECORDS_PER_FILE) -> DataFrame:
    """Fetch pending pages, land their products as CSV, then commit the pages.

    Pending pages are the requested ones without a manifest row.  A page
    whose fetch failed (no body, or not a JSON object) is neither landed nor
    committed.  A page without products is committed with no rows.  Files are
    filled across pages, in the order of crawl, page and position, and their
    paths sort in that order.  Returns the rows read back from this run's
    files with ``crawl_id, page, position`` and the ten fields as text.
    """
    run_id = run_id or uuid.uuid4().hex
    committed_at = committed_at or datetime.now(timezone.utc)
    recover_commits(spark, state, committed_at)
    done = manifest(spark, state, seed_manifest).select(*PAGE)
    pending = requested.select(*PAGE).distinct().join(done, PAGE, "left_anti")

    # Fetch once: the responses are written before anything reads them.
    fetched = materialize(fetch(pending).select(*PAGE, "body"), "fetched-pages")
    ok = fetched.where(F.col("body").isNotNull() & is_json_object(F.col("body")))
    products = F.greatest(F.coalesce(F.size(products_array(F.col("body"))), F.lit(0)), F.lit(0))
    ok.select(*PAGE, products.alias("products")).write.parquet(f"{state.root}/pages/run_id={run_id}")

    # A row's id holds its place: the part in the upper bits, the record within the part in the lower 33.
    order = [*PAGE, "position"]
    place = F.monotonically_increasing_id()
    placed = materialize(flatten_products(ok, PAGE).repartitionByRange(*order).sortWithinPartitions(*order)
                         .select("*", place.alias("place")), "placed-products")
    placed = placed.withColumn(PART, F.lpad(F.shiftright("place", 33).cast("string"), 8, "0"))
    landing.write_landing(placed.repartition(PART).sortWithinPartitions(PART, "place"), state.run_dir(run_id),
                          max_records, partition_by=[PART])
    commit_run(spark, state, run_id, committed_at)

    # within a part, files are numbered in writing order; longer names have the higher numbers
    w = Window.partitionBy(PART).orderBy(F.length("file_path"), "file_path", "scan_pos")
    landed = _landed_records(spark, state.run_dir(run_id)).withColumn("record", F.row_number().over(w) - 1)
    places = placed.select(*order, PART, F.col("place").bitwiseAND(F.lit((1 << 33) - 1)).alias("record"))
    return landed.join(places, [PART, "record"]).select(*order, *PRODUCT_FIELDS)


def _landed_records(spark: SparkSession, run_dir: str) -> DataFrame:
    """The records in a run's landing files; none if it has no files."""
    part = T.StructType([T.StructField(PART, T.StringType())])
    try:
        return landing.read_landing(spark, run_dir, part)
    except AnalysisException:
        columns = [PART, *PRODUCT_FIELDS, "file_path"]
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in columns) + ", scan_pos long")


def land_rows(spark: SparkSession, rows: DataFrame, out_dir: str,
              max_records: int = MAX_RECORDS_PER_FILE) -> DataFrame:
    """Land product rows as bounded CSV files in a new directory; ``file_path, records`` per file."""
    landing.write_landing(rows, out_dir, max_records)
    return landing.files_written(spark, out_dir)


# Load: landing files -> raw table, load log and quarantine.

@dataclass
class LoadState:
    """Where the loader keeps the raw table it appends to, its load log and quarantine."""
    root: str

    @property
    def raw_path(self) -> str:
        return f"{self.root.rstrip('/')}/products_raw"

    @property
    def log_path(self) -> str:
        return f"{self.root.rstrip('/')}/load_log"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root.rstrip('/')}/quarantine"

    @property
    def plan_path(self) -> str:
        return f"{self.root.rstrip('/')}/load_plan"

    @property
    def retracted_path(self) -> str:
        return f"{self.root.rstrip('/')}/retracted"


LOG_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("batch_id", T.LongType()),
                           T.StructField("loaded_at", T.TimestampType()),
                           T.StructField("rows_loaded", T.LongType())])


RETRACTED_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()),
                                 T.StructField("retracted_at", T.TimestampType())])

# Files read by one job: enough to keep a cluster busy, few enough for the driver to name them.
FILES_PER_GROUP = 5000


def retracted_batches(spark: SparkSession, state: LoadState) -> DataFrame:
    return _read_or_empty(spark, state.retracted_path, RETRACTED_SCHEMA).select("batch_id").distinct()


def retract_batch(spark: SparkSession, state: LoadState, batch_id: int, retracted_at: datetime | None = None) -> None:
    """Take a loaded batch out of the raw table and the load log at once, by one row in one file.

    The next load takes the batch's files again, under another id.
    """
    row = (batch_id, retracted_at or datetime.now(timezone.utc))
    (spark.createDataFrame([row], RETRACTED_SCHEMA).coalesce(1).write.mode("append").parquet(state.retracted_path))


def log_entries(spark: SparkSession, state: LoadState, seed: DataFrame | None = None) -> DataFrame:
    """Every file that was ever loaded: the seed log plus this loader's log (one folder per batch)."""
    own = _read_or_empty(spark, state.log_path, LOG_SCHEMA)
    return own if seed is None else seed.select(*LOG_SCHEMA.fieldNames()).unionByName(own)


def load_log(spark: SparkSession, state: LoadState, seed: DataFrame | None = None) -> DataFrame:
    """The files whose rows are in the raw table: all that were loaded but for retracted batches."""
    return log_entries(spark, state, seed).join(retracted_batches(spark, state), "batch_id", "left_anti").select(
        *LOG_SCHEMA.fieldNames())


PLAN_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("owner", T.StringType()),
                            T.StructField("batch_id", T.LongType())])


def load_plan(spark: SparkSession, state: LoadState) -> DataFrame:
    """The files of every batch that was ever started, and who started it."""
    return _read_or_empty(spark, state.plan_path, PLAN_SCHEMA)


def next_batch_id(spark: SparkSession, state: LoadState, seed_log: DataFrame | None, least: int = 1) -> int:
    """An id above those of all batches started or logged so far."""
    used = log_entries(spark, state, seed_log).select("batch_id").unionByName(load_plan(spark, state).select("batch_id"))
    newest = used.agg(F.max("batch_id")).first()[0]
    return max(least, (newest or 0) + 1)


def plan_batch(files: DataFrame, state: LoadState, batch_id: int, owner: str = "load") -> None:
    """Record the files of a batch before any of its data is written; fails if the id is taken."""
    (files.select("path", F.lit(owner).alias("owner"))
     .write.mode("errorifexists").parquet(f"{state.plan_path}/batch_id={batch_id}"))


def finish_batches(spark: SparkSession, landing_root: str, state: LoadState, loaded_at: datetime) -> set[int]:
    """Write the batches again that were started but not logged; returns their ids."""
    logged = log_entries(spark, state).select("batch_id").unionByName(retracted_batches(spark, state))
    open_batches = load_plan(spark, state).select("batch_id").distinct().join(logged, "batch_id", "left_anti").collect()
    for row in sorted(open_batches):
        load_planned(spark, landing_root, state, row["batch_id"], loaded_at)
    return {r["batch_id"] for r in open_batches}


def load_planned(spark: SparkSession, landing_root: str, state: LoadState, batch_id: int, loaded_at: datetime,
                 files_per_group: int = FILES_PER_GROUP) -> None:
    """Load the files of a planned batch.

    A hash of the path deals the files to groups of about ``files_per_group``, which are parsed one
    after the other, so the driver never holds more paths than those of one group.
    """
    files = load_plan(spark, state).where(F.col("batch_id") == batch_id).select("path")
    groups = -(-files.count() // files_per_group)
    group = F.pmod(F.xxhash64("path"), F.lit(groups))
    parsed = new_work_dir(spark, "typed-records")
    for number in range(groups):
        paths = sorted(r["path"] for r in files.where(group == number).collect())
        if paths:
            records = landing.data_records(landing.read_records(spark, landing_root, paths))
            landing.tolerant_types(records).write.mode("append").parquet(parsed)
    write_batch(spark.read.parquet(parsed), state, batch_id, files, loaded_at)


def write_batch(typed: DataFrame, state: LoadState, batch_id: int, files: DataFrame,
                loaded_at: datetime) -> None:
    """Write one batch: accepted rows, quarantined rows, then the log of its files.

    Each goes to the batch's own partition folder, replaced as a whole, so
    writing the same batch again gives the same tables.  ``typed`` is read
    several times and should come from files.
    """
    raw_dir = f"{state.raw_path}/_batch_id={batch_id}"
    (typed.where("accepted")
     .select(*PRODUCT_FIELDS, F.col("path").alias("_source_file"),
             (F.col("record_no") - 1).alias("_ingest_seq"))
     .write.mode("overwrite").parquet(raw_dir))
    (typed.where(~F.col("accepted"))
     .select("path", "record_no", F.concat(F.lit("not a number: "), F.col("reject_column")).alias("reason"),
             *TEXT_FIELDS)
     .write.mode("overwrite").parquet(f"{state.quarantine_path}/_batch_id={batch_id}"))
    counts = typed.sparkSession.read.parquet(raw_dir).groupBy(F.col("_source_file").alias("path")) \
        .agg(F.count(F.lit(1)).alias("rows_loaded"))
    (files.select("path").distinct().join(counts, "path", "left")
     .select("path", F.lit(loaded_at).cast("timestamp").alias("loaded_at"),
             F.coalesce("rows_loaded", F.lit(0).cast("long")).alias("rows_loaded"))
     .write.mode("overwrite").parquet(f"{state.log_path}/batch_id={batch_id}"))


def run_load(spark: SparkSession, landing_root: str, state: LoadState, batch_id: int,
             listing: DataFrame | None = None, seed_log: DataFrame | None = None,
             loaded_at: datetime | None = None, pattern: str = STAGED_FILE_PATTERN) -> DataFrame:
    """Append staged files not yet in the load log to the raw table as batch ``batch_id``.

    Accepted records go to ``products_raw/_batch_id=<batch>``, rejected ones
    with path, record number and reason to the quarantine, then every new file
    is logged with its accepted row count, including files with no records.
    Batches that an earlier run left unfinished are completed first.  If
    ``batch_id`` is one of them, files that arrived since wait for the next
    load; an id that is already loaded is refused.  Returns the batch's rows.
    """
    loaded_at = loaded_at or datetime.now(timezone.utc)
    finished = finish_batches(spark, landing_root, state, loaded_at)
    if batch_id in finished:
        return appended_rows(spark, state, batch_id)
    log = load_log(spark, state, seed_log)
    listing = listing if listing is not None else landing.list_files(spark, landing_root)
    new = landing.staged_files(listing, pattern).select("path").join(log.select("path"), "path", "left_anti")
    if not new.limit(1).count():
        return appended_rows(spark, state, batch_id, empty=True)
    if log_entries(spark, state, seed_log).where(F.col("batch_id") == batch_id).limit(1).count():
        raise ValueError(f"batch {batch_id} was already loaded; batch ids are never reused")
    plan_batch(new, state, batch_id)
    load_planned(spark, landing_root, state, batch_id, loaded_at)
    return appended_rows(spark, state, batch_id)


def appended_rows(spark: SparkSession, state: LoadState, batch_id: int, empty: bool = False) -> DataFrame:
    cols = PRODUCT_FIELDS + ["_batch_id", "_source_file", "_ingest_seq"]
    if empty:
        return spark.createDataFrame([], "id string, code string, product_name string, brands string, "
                                         "countries string, categories string, ingredients_text string, "
                                         "nutriscore_grade string, energy_100g double, sugars_100g double, "
                                         "_batch_id long, _source_file string, _ingest_seq long")
    raw = spark.read.parquet(state.raw_path)
    return raw.where(F.col("_batch_id") == batch_id).select(
        *PRODUCT_FIELDS, F.col("_batch_id").cast("long"), "_source_file", F.col("_ingest_seq").cast("long")
    ).select(*cols)


def without_retracted(spark: SparkSession, state: LoadState, raw: DataFrame) -> DataFrame:
    """The raw rows of all batches but the retracted ones."""
    gone = retracted_batches(spark, state).withColumnRenamed("batch_id", "_batch_id")
    return raw.join(gone, "_batch_id", "left_anti").select(*raw.columns)


def loaded_rows(spark: SparkSession, state: LoadState) -> DataFrame:
    """All rows this loader appended to the raw table so far, without retracted batches."""
    return without_retracted(spark, state, _read_or_empty(spark, state.raw_path, RAW_PRODUCTS))


def reconcile(log: DataFrame, raw: DataFrame) -> DataFrame:
    """Per (file, batch) in the log or the raw table: logged versus present rows.

    Log rows and raw rows are grouped together per (file, batch): one
    aggregation, no join.
    """
    events = log.select("path", "batch_id", F.lit(1).alias("logged"), F.col("rows_loaded"),
                        F.lit(0).alias("present")).unionByName(
        raw.select(F.col("_source_file").alias("path"), F.col("_batch_id").alias("batch_id"),
                   F.lit(0).alias("logged"), F.lit(None).cast("long").alias("rows_loaded"),
                   F.lit(1).alias("present")))
    j = events.groupBy("path", "batch_id").agg(
        F.max("rows_loaded").alias("logged_rows"), F.sum("logged").alias("__logged"),
        F.sum("present").cast("long").alias("raw_rows"))
    status = (F.when(F.col("__logged") == 0, F.lit("unlogged"))
              .when(F.col("logged_rows").isNull(), F.lit("unknown"))
              .when(F.col("logged_rows") == F.col("raw_rows"), F.lit("match"))
              .otherwise(F.lit("mismatch")))
    return j.select("path", "batch_id", "logged_rows", "raw_rows", status.alias("status"))


# Entry points over a catalog folder.

def crawl_pages_to_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the recorded API fetches through the crawl job into a new landing area.

    Pages already in the crawl manifest are skipped; the rest are served by
    their latest recorded fetch, landed as CSV and committed.
    """
    pages = catalog.read_table(spark, folder, "api_pages")
    state = CrawlState(new_work_dir(spark, "crawl"))
    return run_crawl(spark, pages, recorded_fetch(pages), state,
                     seed_manifest=catalog.read_table(spark, folder, "crawl_manifest"))


def land_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Land every flattened product row of the recorded pages as bounded CSV files."""
    pages = catalog.read_table(spark, folder, "api_pages")
    rows = flatten_products(pages, ["crawl_id", "page", "fetched_at"])
    return land_rows(spark, rows, new_work_dir(spark, "landing"))


def list_staged_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files the loader picks up, from the landing listing table."""
    listing = catalog.read_table(spark, folder, "landed_files").select("path", "length", "modified_at")
    return landing.staged_files(listing)


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Load log against raw table: logged versus present rows per file and batch."""
    return reconcile(catalog.read_table(spark, folder, "load_log"),
                     catalog.read_table(spark, folder, "products_raw"))
