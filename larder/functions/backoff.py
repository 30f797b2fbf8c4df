"""The fetch policy's retry backoff, as a column expression and in Python.

After failed attempt ``a`` (0-based) the fetcher waits ``base * 2**a``
seconds.  The base depends on how the attempt failed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Attempts per page fetch; the last attempt is followed by no wait.
MAX_ATTEMPTS = 8

# Backoff base in seconds: HTTP 429, any other HTTP status, a network error
# (timeout or refused connection), and anything else.
BASE_RATE_LIMITED = 10
BASE_HTTP_ERROR = 5
BASE_NETWORK_ERROR = 15
BASE_OTHER = 5

NETWORK_ERRORS = ("TimeoutError", "ClientConnectorError")


def backoff_base(status: Column, error: Column) -> Column:
    return (
        F.when(status == 429, F.lit(BASE_RATE_LIMITED))
        .when(status.isNotNull(), F.lit(BASE_HTTP_ERROR))
        .when(error.isin(*NETWORK_ERRORS), F.lit(BASE_NETWORK_ERROR))
        .otherwise(F.lit(BASE_OTHER))
    ).cast("long")


def backoff_seconds(status: Column, error: Column, attempt: Column) -> Column:
    """Seconds to wait after a failed attempt; ``base * 2**attempt``."""
    return (backoff_base(status, error) * F.pow(F.lit(2), attempt)).cast("long")


def is_failed_attempt(status: Column) -> Column:
    return status.isNull() | (status != 200)


def wait_after(status: int | None, error: str | None, attempt: int) -> float:
    """Python form of the same rule, used by the fetcher on executors."""
    if status == 429:
        base = BASE_RATE_LIMITED
    elif status is not None:
        base = BASE_HTTP_ERROR
    elif error in NETWORK_ERRORS:
        base = BASE_NETWORK_ERROR
    else:
        base = BASE_OTHER
    return float(base * (2 ** attempt))
