"""larder: a Spark-native product-catalog warehouse.

It crawls a paged product API, lands the product records as CSV files, loads
them into a typed raw table, cleans and deduplicates them into a silver table,
keeps Type 2 history of products and list members, builds a star schema
(dimensions, bridges and a nutrition fact), and runs data-quality checks and
reports.  Every step is a DataFrame transformation planned by Catalyst.

Layout:

* ``larder.functions`` - column expressions (cleaning rules, keys, numeric
  parsing, the fetch backoff policy).
* ``larder.operators`` - generic DataFrame operators (newest row per key,
  list explosion, SCD Type 2 merge, ordered global numbering, key checks,
  connected components).
* ``larder.sources`` - page bodies, the landing CSV format, the fetcher and
  the versioned table store.
* ``larder.plans`` - the warehouse jobs and reports built from the above.
* ``larder.streaming`` - Structured Streaming forms of page flattening and
  file loading.
"""

__all__ = ["config", "session", "catalog"]
