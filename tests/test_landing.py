"""Landing CSV files: exact round trip, record parsing, typed load and restartable jobs."""

import os
import shutil
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from larder.plans import ingest
from larder.schemas import PRODUCT_FIELDS
from larder.sources.fetch import recorded_fetch

TEXT = ", ".join(f"{c} string" for c in PRODUCT_FIELDS)

# Invented product rows with every awkward character the format must carry.
AWKWARD = [
    ("  lead", "trail  ", 'say "hi"', "a,b", "line1\nline2", "back\\", "ünïcødé ✓ 漢字", "", None, "1.5"),
    ("2", None, "x", None, None, None, None, None, "abc", None),
    ("\t3", "c", '""', ",", "\r\n", "\\", " ", "NULLish", "-1", "2e3"),
]


def write(root, name, text):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


HEADER = ",".join(PRODUCT_FIELDS) + "\n"


def landing_area(root):
    # Invented landing files: a good file, one with short/long/bad records, and files to ignore.
    write(root, "d1/product_part_1.csv", HEADER + '1,c,"a, ""b""\nc",,,,,,3.5,0\n2,c,n,,,,,,NULL,\n')
    write(root, "d1/product_part_2.csv", HEADER + "3,c\n4,c,n,,,,,,1,2,extra,x\n5,c,n,,,,,,1.5d,2\n6,c,n,,,,,,1,12,5\n")
    write(root, "d1/other_1.csv", HEADER + "9,c,n,,,,,,1,1\n")
    write(root, "d1/product_part_3.csv.tmp", HEADER)
    write(root, "d2/product_part_4.csv", "")


def listing_of(spark, root):
    files = [(os.path.relpath(os.path.join(d, f), root), os.path.getsize(os.path.join(d, f)))
             for d, _, names in os.walk(root) for f in names]
    return spark.createDataFrame(files, "path string, length long")


PAGE = ("crawl_id string, page long, fetched_at timestamp, http_status int, attempts int, body string")
T = datetime(2025, 7, 7, tzinfo=timezone.utc)


def test_crawl_skips_committed_and_survives_a_stop(spark, work_dir):
    # Invented recorded fetches: three good pages, one failed, one without products.
    body = '{{"products": [{{"id": "{p}a"}}, {{"id": "{p}b"}}]}}'
    fetches = [("c", p, T, 200, 1, body.format(p=p)) for p in (1, 2, 3)]
    fetches += [("c", 4, T, 500, 8, None), ("c", 5, T, 200, 1, '{"count": 0}')]
    pages = spark.createDataFrame(fetches, PAGE)
    seed = spark.createDataFrame([("c", 1, T)], "crawl_id string, page long, committed_at timestamp")
    state = ingest.CrawlState(work_dir)
    rows = ingest.run_crawl(spark, pages, recorded_fetch(pages), state, seed_manifest=seed, run_id="r1")
    got = sorted((r.page, r.position, r.id) for r in rows.collect())
    assert got == [(2, 0, "2a"), (2, 1, "2b"), (3, 0, "3a"), (3, 1, "3b")]
    committed = {r.page for r in ingest.manifest(spark, state, seed).collect()}
    assert committed == {1, 2, 3, 5}
    assert ingest.run_crawl(spark, pages, recorded_fetch(pages), state, seed_manifest=seed,
                            run_id="r2").count() == 0


@pytest.mark.parametrize("stop", ["plan", "raw", "quarantine"])
@pytest.mark.parametrize("again", [5, 6])
def test_stopped_load_is_completed(spark, work_dir, monkeypatch, stop, again):
    """A load that stops after any of its writes loses nothing, whichever id the rerun has."""
    root, state = os.path.join(work_dir, "in"), ingest.LoadState(os.path.join(work_dir, "state"))
    write(root, "d/product_part_1.csv", HEADER + "1,c,n,,,,,,1,1\n2,c,n,,,,,,bad,1\n")  # made-up records
    write(root, "d/product_part_2.csv", HEADER + "3,c,n,,,,,,bad,1\n")
    whole = ingest.write_batch

    def stopped(typed, state, batch_id, files, loaded_at):
        if stop != "plan":
            whole(typed, state, batch_id, files, loaded_at)
            shutil.rmtree(f"{state.log_path}/batch_id={batch_id}")
        if stop == "raw":
            shutil.rmtree(f"{state.quarantine_path}/_batch_id={batch_id}")
        raise KeyboardInterrupt

    monkeypatch.setattr(ingest, "write_batch", stopped)
    with pytest.raises(KeyboardInterrupt):
        ingest.run_load(spark, root, state, batch_id=5)
    monkeypatch.setattr(ingest, "write_batch", whole)
    assert ingest.run_load(spark, root, state, batch_id=again).count() == (1 if again == 5 else 0)
    assert spark.read.parquet(state.raw_path).count() == 1
    assert sorted(r.record_no for r in spark.read.parquet(state.quarantine_path).collect()) == [1, 2]
    assert sorted(r.path for r in ingest.load_log(spark, state).collect()) == [
        "d/product_part_1.csv", "d/product_part_2.csv"]


ODD_NAMES = [f"d/product_part_{name}.csv" for name in (
    "a[1]", "{b,c}", "*", "?", "a b", "100%25", "a+b", "back\\slash", "é", "x=1,y#z")]


@pytest.mark.parametrize("files_per_group", [1, 100])
def test_any_file_name_loads_once(spark, work_dir, monkeypatch, files_per_group):
    """Names that a reader could take for patterns, loaded in groups of any size."""
    root, state = os.path.join(work_dir, "in"), ingest.LoadState(os.path.join(work_dir, "state"))
    for i, name in enumerate(ODD_NAMES):
        write(root, name, HEADER + f"{i},c,n,,,,,,1,1\n")
    whole = ingest.load_planned
    monkeypatch.setattr(ingest, "load_planned", lambda *args: whole(*args, files_per_group=files_per_group))
    rows = ingest.run_load(spark, root, state, batch_id=1).collect()
    assert {r._source_file: int(r.id) for r in rows} == {name: i for i, name in enumerate(ODD_NAMES)}
    assert len(rows) == len(ODD_NAMES) and ingest.run_load(spark, root, state, batch_id=2).count() == 0


def test_retracted_batch_can_be_loaded_again(spark, work_dir):
    root, state = os.path.join(work_dir, "in"), ingest.LoadState(os.path.join(work_dir, "state"))
    write(root, "d/product_part_1.csv", HEADER + "1,c,faulty,,,,,,1,1\n")  # made-up record
    ingest.run_load(spark, root, state, batch_id=1)
    write(root, "d/product_part_2.csv", HEADER + "2,c,n,,,,,,1,1\n")
    ingest.run_load(spark, root, state, batch_id=2)
    ingest.retract_batch(spark, state, 1)
    assert [r.id for r in ingest.loaded_rows(spark, state).collect()] == ["2"]
    assert [r.path for r in ingest.load_log(spark, state).collect()] == ["d/product_part_2.csv"]
    with pytest.raises(ValueError):
        ingest.run_load(spark, root, state, batch_id=1)
    assert ingest.next_batch_id(spark, state, None) == 3
    write(root, "d/product_part_1.csv", HEADER + "1,c,mended,,,,,,1,1\n")
    assert [r.product_name for r in ingest.run_load(spark, root, state, batch_id=3).collect()] == ["mended"]
    assert {(r.id, r._batch_id) for r in ingest.loaded_rows(spark, state).collect()} == {("1", 3), ("2", 2)}
