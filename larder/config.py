"""Run parameters shared by the warehouse jobs.

The query entry points take ``(spark, folder)``; anything else they need is a
keyword argument whose default is defined here.
"""

from __future__ import annotations

from datetime import datetime, timezone

# Run time stamped on silver rows, staged lists, new history versions and the
# fact's load_time when the caller gives none: the nightly refresh of 2025-07-21.
RUN_TS = datetime(2025, 7, 21, 0, 0, 0, tzinfo=timezone.utc)

# Instant used by the point-in-time product lookup when the caller gives none.
AS_OF_TS = datetime(2025, 1, 20, 0, 0, 0, tzinfo=timezone.utc)

# Batch id given to rows appended by the file load when the caller gives none.
LOAD_BATCH_ID = 18

# Landing files hold at most this many records each.
MAX_RECORDS_PER_FILE = 10000

# Only landed files whose whole path matches this pattern are loaded.
STAGED_FILE_PATTERN = r".*product_part_.*\.csv"
