"""Streams restarted on their checkpoints neither repeat nor lose input."""

import os
from datetime import datetime, timezone

from larder.plans.ingest import LoadState, load_log, run_load
from larder.schemas import PRODUCT_FIELDS
from larder.streaming import landing as landing_stream

T = datetime(2025, 7, 7, tzinfo=timezone.utc)


HEADER = ",".join(PRODUCT_FIELDS) + "\n"


def write_file(root, name, body):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(HEADER + body)


def test_landing_stream_restart_and_skips(spark, work_dir):
    root = os.path.join(work_dir, "landing")
    state = LoadState(os.path.join(work_dir, "state"))
    ckpt = os.path.join(work_dir, "ckpt")
    write_file(root, "a/product_part_1.csv", "1,c,n,,,,,,1,1\n2,c,n,,,,,,abc,1\n")
    write_file(root, "a/product_part_0.csv", "0,c,n,,,,,,1,1\n")
    write_file(root, "a/other_1.csv", "9,c,n,,,,,,1,1\n")
    seed = spark.createDataFrame([("a/product_part_0.csv", 1, T, 1)],
                                 "path string, batch_id long, loaded_at timestamp, rows_loaded long")
    landing_stream.start_load(spark, root, state, ckpt, seed_log=seed, first_batch_id=10).awaitTermination()
    write_file(root, "b/product_part_2.csv", "3,c,n,,,,,,1,1\n")
    landing_stream.start_load(spark, root, state, ckpt, seed_log=seed, first_batch_id=10).awaitTermination()
    raw = spark.read.parquet(state.raw_path)
    assert sorted(r.id for r in raw.collect()) == ["1", "3"]
    assert spark.read.parquet(state.quarantine_path).count() == 1
    logged = {r.path for r in load_log(spark, state).collect()}
    assert logged == {"a/product_part_1.csv", "b/product_part_2.csv"}


def test_stream_after_batch_load_keeps_everything(spark, work_dir):
    """Batch and stream take the same files, and neither overwrites the other's rows."""
    first, second = os.path.join(work_dir, "first"), os.path.join(work_dir, "second")
    state = LoadState(os.path.join(work_dir, "state"))
    write_file(first, "a/product_part_1.csv", "1,c,n,,,,,,1,1\n")
    run_load(spark, first, state, batch_id=18)
    write_file(second, "b/old_product_part_2.csv", "2,c,n,,,,,,1,1\n3,c,n,,,,,,bad,1\n")
    write_file(second, "b/product_part_3.csv", "4,c,n,,,,,,1,1\n")
    landing_stream.start_load(spark, second, state, os.path.join(work_dir, "ckpt")).awaitTermination()
    assert sorted(r.id for r in spark.read.parquet(state.raw_path).collect()) == ["1", "2", "4"]
    assert spark.read.parquet(state.quarantine_path).count() == 1
    assert load_log(spark, state).groupBy("path").count().where("count = 1").count() == 3


def test_stream_takes_any_file_name(spark, work_dir):
    root, state = os.path.join(work_dir, "in"), LoadState(os.path.join(work_dir, "state"))
    names = [f"a/product_part_{n}.csv" for n in ("[1]", "{b,c}", "*", "?", "a b", "5%25")]
    for i, name in enumerate(names):
        write_file(root, name, f"{i},c,n,,,,,,1,1\n")
    landing_stream.start_load(spark, root, state, os.path.join(work_dir, "ckpt")).awaitTermination()
    assert {r._source_file for r in spark.read.parquet(state.raw_path).collect()} == set(names)


def test_number_of_micro_batches_does_not_follow_the_backlog(spark, work_dir):
    """A longer backlog makes larger micro-batches, and every file is loaded once."""
    assert [landing_stream.batch_size(n) for n in (0, 11, 803, 10**6)] == [4, 4, 101, landing_stream.FILES_PER_BATCH]
    root, state = os.path.join(work_dir, "landing"), LoadState(os.path.join(work_dir, "state"))
    for i in range(60):
        write_file(root, f"a/product_part_{i}.csv", f"{i},c,n,,,,,,1,1\n" if i else "")
    landing_stream.start_load(spark, root, state, os.path.join(work_dir, "ckpt"),
                              files_per_batch=landing_stream.batch_size(60)).awaitTermination()
    raw = spark.read.parquet(state.raw_path)
    assert sorted(int(r.id) for r in raw.collect()) == list(range(1, 60))
    assert raw.select("_batch_id").distinct().count() == 8
    assert load_log(spark, state).count() == 60
