"""The daily run from delivered files and crawled pages to the fact."""

import os
from datetime import datetime, timezone

import pytest

from larder.plans import daily, ingest
from larder.schemas import PRODUCT_FIELDS
from larder.sources.fetch import recorded_fetch

RUN = datetime(2025, 7, 21, tzinfo=timezone.utc)
PAGE = "crawl_id string, page long, fetched_at timestamp, http_status int, attempts int, body string"


def product(key: str, brands: str, energy: str) -> str:
    return f'{{"id": "{key}", "product_name": "p{key}", "brands": "{brands}", "nutriments": {{"energy_100g": {energy}}}}}'


@pytest.mark.parametrize("stop", [None, "commit_run", "write_batch"])
def test_daily_run_twice(spark, work_dir, monkeypatch, stop):
    """Crawled records win over delivered ones, and a second run, also after a stop, repeats nothing."""
    # Invented pages and one invented delivered file; product 1 is in both.
    bodies = [product("1", "Acme,Zed", "12.50"), product("2", "Acme", "3")]
    pages = spark.createDataFrame([("c", i, RUN, 200, 1, f'{{"products": [{b}]}}') for i, b in enumerate(bodies)], PAGE)
    landing_root, state_root = os.path.join(work_dir, "landing"), os.path.join(work_dir, "state")
    os.makedirs(landing_root)
    with open(os.path.join(landing_root, "product_part_1.csv"), "w", encoding="utf-8") as fh:
        fh.write(",".join(PRODUCT_FIELDS) + "\n1,c,old,Old,,,,,1,1\n3,c,n,,,,,,7,1\n")

    def run():
        rows = daily.daily_run(spark, landing_root, state_root, pages, recorded_fetch(pages), RUN).collect()
        return sorted((r.product_id, r.brand_name or "", r.energy_100g) for r in rows)

    if stop:
        def stopped(*args, **kwargs):
            raise KeyboardInterrupt

        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(ingest, stop, stopped)
            run()
    expected = [("1", "acme", 12.5), ("1", "zed", 12.5), ("2", "acme", 3.0), ("3", "", 7.0)]
    assert run() == expected
    assert run() == expected
    assert ingest.loaded_rows(spark, ingest.LoadState(f"{state_root}/load")).count() == 4
