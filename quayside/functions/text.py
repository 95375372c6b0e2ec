"""Text normalisation helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(c: Column) -> Column:
    """Leading and trailing white space removed (tabs and line breaks too, unlike ``trim``)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def norm_email(c: Column) -> Column:
    """Email compared trimmed and lower-cased."""
    return F.lower(strip_ws(c))


def is_json(value: Column) -> Column:
    """True when ``value`` is one complete JSON value of any kind, with nothing behind it; False for NULL."""
    # Elements put behind the value count only if it does not close the array itself.
    lengths = [F.json_array_length(F.concat(F.lit("["), value, F.lit(",0" * more + "]"))) for more in (1, 2)]
    return F.coalesce((lengths[0] == 2) & (lengths[1] == 3), F.lit(False))


def is_json_object(value: Column) -> Column:
    """True when ``value`` is one complete JSON object, with nothing behind it; False for NULL."""
    return F.coalesce(F.json_object_keys(value).isNotNull(), F.lit(False)) & is_json(value)
