"""Cleaning rules for product text, as Spark column expressions.

``trim`` removes leading and trailing U+0020 only.  Whitespace in the regular
expressions (``\\s``) is U+0009 to U+000D and U+0020, as in Java.  Missing
text becomes ``''`` so silver text columns are never NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-case Vietnamese letters and the ASCII letter each folds to.
VIETNAMESE_FOLD = {
    "a": "áàảãạăắằẳẵặâấầẩẫậ",
    "e": "éèẻẽẹêếềểễệ",
    "i": "íìỉĩị",
    "o": "óòỏõọôốồổỗộơớờởỡợ",
    "u": "úùủũụưứừửữự",
    "y": "ýỳỷỹỵ",
    "d": "đ",
}

GRADES = ["A", "B", "C", "D", "E"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: Column | str, table: dict[str, str] = VIETNAMESE_FOLD) -> Column:
    """Replace each letter of the table by its ASCII base letter."""
    source = "".join(table.values())
    target = "".join(base * len(letters) for base, letters in table.items())
    return F.translate(_col(c), source, target)


def is_blank(c: Column | str) -> Column:
    """NULL, or nothing left after trimming spaces."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")


def clean_id(c: Column | str) -> Column:
    return F.coalesce(F.trim(_col(c)), F.lit(""))


def product_key(c: Column | str) -> Column:
    """The product identity the silver rules use: trimmed id, NULL as ''."""
    return clean_id(c)


def clean_code(c: Column | str) -> Column:
    return F.coalesce(F.trim(F.lower(_col(c))), F.lit(""))


def clean_name(c: Column | str, table: dict[str, str] = VIETNAMESE_FOLD) -> Column:
    """Fold, keep ASCII letters, digits, whitespace and '-', squeeze whitespace."""
    x = F.regexp_replace(fold(_col(c), table), r"[^a-zA-Z0-9\s\-]", "")
    x = F.regexp_replace(x, r"\s+", " ")
    return F.coalesce(F.trim(x), F.lit(""))


def clean_label_list(c: Column | str, table: dict[str, str] = VIETNAMESE_FOLD) -> Column:
    """Brand and category lists: lower, fold, keep a-z, 0-9, ',', whitespace, '-'."""
    x = F.regexp_replace(fold(F.lower(_col(c)), table), r"[^a-z0-9,\s\-]", "")
    return F.coalesce(F.trim(x), F.lit(""))


def clean_country_list(c: Column | str) -> Column:
    """Country lists: upper, keep A-Z, 0-9, ',', whitespace, '-'; no folding."""
    x = F.regexp_replace(F.upper(_col(c)), r"[^A-Z0-9,\s\-]", "")
    return F.coalesce(F.trim(x), F.lit(""))


def clean_ingredients(c: Column | str, table: dict[str, str] = VIETNAMESE_FOLD) -> Column:
    """Lower, fold and squeeze whitespace; punctuation is kept."""
    x = F.regexp_replace(fold(F.lower(_col(c)), table), r"\s+", " ")
    return F.coalesce(F.trim(x), F.lit(""))


def clean_grade(c: Column | str) -> Column:
    """Upper-cased, trimmed grade when it is A to E, else NULL."""
    g = F.trim(F.upper(_col(c)))
    return F.when(g.isin(*GRADES), g)


def valid_energy(c: Column | str) -> Column:
    """Energy is kept only when positive."""
    c = _col(c)
    return F.when(c > 0, c)


def valid_sugars(c: Column | str) -> Column:
    """Sugars are kept when zero or positive."""
    c = _col(c)
    return F.when(c >= 0, c)


def clean_member(kind: str, c: Column | str) -> Column:
    """Clean one list element by the rule of its list (brand, category, country)."""
    if kind == "country":
        return clean_country_list(c)
    return clean_label_list(c)
