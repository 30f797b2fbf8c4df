"""Small invented inputs shared by the tests."""

from __future__ import annotations

from datetime import datetime, timezone

from larder.schemas import MEMBER_HISTORY, PRODUCT_HISTORY, RAW_PRODUCTS

T1 = datetime(2025, 1, 1, tzinfo=timezone.utc)
T2 = datetime(2025, 1, 2, tzinfo=timezone.utc)
RUN = datetime(2025, 7, 21, tzinfo=timezone.utc)

# Invented raw product rows covering accents, padding, blanks, bad grades and measures.
GOLDEN_RAW = [
    ("1", "A1", "Old name", "Acme", "France", "Snacks", "x", "b", 1.0, 1.0),
    ("1", "A1", "Crème  brûlée!", "Acme, Nestlé,,ACME", "France, España", "Desserts,Dairy",
     "Milk,  SUCRÉ (5%)", " a ", 400.0, 20.0),
    (" 2 ", "A1", "Éclair", "Acme", "en:France", None, None, "unknown", 100.0, 0.0),
    ("3", None, "Phở Việt", None, "Việt Nam", "Soups", "Bánh phở", "C", 0.0, -1.0),
    ("4", "D4", None, "Acme", "France", "Snacks", None, "d", 50.0, 5.0),
    ("5", "E5", "!!!", "Acme", "France", "Snacks", None, "e", 50.0, 5.0),
    (None, None, "No id one", "Zed", None, None, None, None, 10.0, 1.0),
    (None, None, "No id two", "Zed", None, None, None, None, None, 2.0),
]

GOLDEN_SILVER = [
    ("1", "a1", "Creme brlee", "acme, nestle,,acme", "FRANCE, ESPAA", "desserts,dairy",
     "milk, sucre (5%)", "A", 400.0, 20.0),
    ("2", "a1", "clair", "acme", "ENFRANCE", "", "", None, 100.0, 0.0),
    ("3", "", "Pho Viet", "", "VIT NAM", "soups", "banh pho", "C", None, None),
    ("", "", "No id two", "zed", "", "", "", None, None, 2.0),
]


def raw_frame(spark, rows, batch_id=1, source="bronze/f.csv"):
    full = [(*r, batch_id, source, i) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, RAW_PRODUCTS)


def empty_product_history(spark):
    return spark.createDataFrame([], PRODUCT_HISTORY)


def empty_member_history(spark):
    return spark.createDataFrame([], MEMBER_HISTORY)
