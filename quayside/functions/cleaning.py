"""Cell cleaning and column-name rules for landed tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = r"^[0-9]+$"


def blank_to_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None)).otherwise(c)


def trimmed(c: Column) -> Column:
    """Leading and trailing space characters removed; empty becomes NULL."""
    return blank_to_null(F.trim(c))


def stripped_bigint(c: Column) -> Column:
    """Every space removed, then a whole number as BIGINT; anything else is NULL."""
    s = F.replace(c, F.lit(" "), F.lit(""))
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("bigint"))


def whitespace_cleaned(c: Column) -> Column:
    """Carriage returns removed, surrounding white space trimmed, empty as NULL."""
    s = F.regexp_replace(F.regexp_replace(c, "\r", ""), r"^\s+|\s+$", "")
    return blank_to_null(s)


def plain_decimal(c: Column) -> Column:
    """An all-digit string without its leading zeros (``07`` -> ``7``), exact at any length."""
    return F.regexp_replace(c, r"^0+(?=[0-9])", "")


def clean_name(name: str, position: int) -> str:
    """Header rule: split on spaces, keep the words made only of letters, join with ``_``.

    An empty result becomes ``col_<1-based position>``.
    """
    words = [w for w in name.split(" ") if w and w.isalpha()]
    return "_".join(words) or f"col_{position}"


def dedupe_names(names: list[str]) -> list[str]:
    """Suffix repeated names with ``_2``, ``_3`` ... in order of appearance."""
    seen: dict[str, int] = {}
    out = []
    for n in names:
        k = seen.get(n, 0) + 1
        seen[n] = k
        out.append(n if k == 1 else f"{n}_{k}")
    return out


def clean_names(names: list[str]) -> list[str]:
    return dedupe_names([clean_name(n, i + 1) for i, n in enumerate(names)])


def catalog_names(names: list[str]) -> list[str]:
    """Header names in lower case, made unique; an empty one becomes ``col_<1-based position>``."""
    return dedupe_names([n.strip().lower() or f"col_{i + 1}" for i, n in enumerate(names)])
