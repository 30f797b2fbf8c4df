"""The product API as a Spark data source: ``spark.read.format("product_pages")``.

Reads a range of numbered pages of one crawl.  The range is split into
``partitions`` contiguous page ranges, one per task, so the option bounds
how many requests are in flight; each task paces its requests and retries
with the backoff policy.  Rows are ``crawl_id, page, body, http_status,
attempts, error``; a page that failed every attempt has a NULL body.

Options: ``url`` (template with ``{page}`` and optionally ``{crawl_id}``),
``crawl_id``, ``first``, ``last``, ``partitions`` (default 10),
``spacing_s`` (default 0.5), ``max_attempts`` (default 8), ``timeout_s``
(default 180).  Register once per session with
``spark.dataSource.register(ProductPages)``.  Each read fetches again, so
write the result out before reading it twice.
"""

from __future__ import annotations

import time

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from larder.functions.backoff import MAX_ATTEMPTS
from larder.sources.fetch import FETCH_SCHEMA, REQUEST_SPACING_S, Pacer, fetch_one, http_transport


class PageRange(InputPartition):
    def __init__(self, first: int, last: int):
        super().__init__(None)
        self.first, self.last = first, last


class ProductPages(DataSource):
    @classmethod
    def name(cls) -> str:
        return "product_pages"

    def schema(self) -> str:
        return FETCH_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return ProductPagesReader(self.options)


class ProductPagesReader(DataSourceReader):
    def __init__(self, options):
        self.url = options["url"]
        self.crawl_id = options["crawl_id"]
        self.first = int(options.get("first", 1))
        self.last = int(options["last"])
        self.parts = max(1, int(options.get("partitions", 10)))
        self.spacing_s = float(options.get("spacing_s", REQUEST_SPACING_S))
        self.max_attempts = int(options.get("max_attempts", MAX_ATTEMPTS))
        self.timeout_s = float(options.get("timeout_s", 180))

    def partitions(self):
        pages = self.last - self.first + 1
        step = -(-pages // self.parts)
        return [PageRange(start, min(start + step - 1, self.last))
                for start in range(self.first, self.last + 1, step)]

    def read(self, partition: PageRange):
        transport = http_transport(self.url, self.timeout_s)
        pacer = Pacer(time.sleep, self.spacing_s)
        for page in range(partition.first, partition.last + 1):
            yield fetch_one(transport, self.crawl_id, page, pacer, self.max_attempts)
