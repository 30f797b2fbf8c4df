"""Page bodies: flattening, classification and key paths on invented bodies."""

from datetime import datetime, timezone

from larder.functions.backoff import wait_after
from larder.sources.fetch import fetch_pages

T = datetime(2025, 7, 7, tzinfo=timezone.utc)

# Invented API page bodies, including broken ones.
BODIES = [
    ("ok", '{"products": [{"id": "007", "code": "x", "nutriments": {"energy_100g": 3.5, "sugars_100g": "1.25"}},'
           ' {"id": null, "lang": "fr", "nutriments": null}, 5, {"product_name": " Tab\\tname ", "salt_100g": 1,'
           ' "nutriments": {"energy_100g": 1, "fat": 2}}]}'),
    ("empty", '{"products": []}'),
    ("none", '{"count": 0}'),
    ("notarray", '{"products": {"id": "1"}}'),
    ("invalid", '{"products": [{"id": "tru'),
    ("array", '[{"products": []}]'),
    ("failed", None),
]


def frame(spark):
    return spark.createDataFrame([(k, 1, T, 200, 1, b) for k, b in BODIES],
                                 "crawl_id string, page long, fetched_at timestamp, http_status int, "
                                 "attempts int, body string")


def test_fetch_retry_policy(spark):
    # An invented transport: page 1 is rate-limited twice, page 2 always times out.
    def transport(crawl_id, page):
        transport.calls.setdefault(page, 0)
        transport.calls[page] += 1
        if page == 1:
            return (200, '{"products": []}', None) if transport.calls[page] > 2 else (429, None, None)
        return (None, None, "TimeoutError")
    transport.calls = {}
    waits = []
    want = spark.createDataFrame([("c", 1), ("c", 2)], "crawl_id string, page long")
    got = {r.page: r for r in fetch_pages(want, transport, concurrency=1, sleep=waits.append,
                                          spacing_s=0.0).collect()}
    assert got[1].attempts == 3 and got[1].body == '{"products": []}'
    assert got[2].attempts == 8 and got[2].body is None and got[2].error == "TimeoutError"
    assert wait_after(429, None, 0) == 10 and wait_after(429, None, 1) == 20
    assert wait_after(None, "TimeoutError", 6) == 15 * 64 and wait_after(503, None, 2) == 20
