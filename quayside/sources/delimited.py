"""Delimited (CSV) files parsed inside Spark.

Files are parsed from their bytes so that each record keeps its file and its
position, which the ordered merges and quarantine reports need. The record
split honours double-quoted fields that hold commas and line breaks, LF,
CRLF or CR line ends and a last line without an end. All work is JVM-side:
regular expressions split records and fields, and ``posexplode`` keeps their
positions. One file is one row, so files parse in parallel; like Spark's own
multi-line CSV reader, a single file is not split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .files import decoded, spread

# A quote opens a quoted field only at the start of a cell and closes it only at
# its end; anywhere else it is text. Possessive quantifiers keep the Java regex
# engine from recursing per character on long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_CELL = r"(?:" + _QUOTED + r"(?=[,\r\n]|\z)|[^,\r\n]*+)"
_CELLS = _CELL + r"(?:," + _CELL + r")*+"
# A record: cells, then one line end; or a non-empty last record without a line end.
RECORD_PATTERN = _CELLS + r"(?:\r\n|\n|\r)|(?!\z)" + _CELLS + r"\z"
LINE_END = r"(?:\r\n|\n|\r)\z"
# One field after a comma (a comma is put before the record, so every match
# consumes at least one character): a quoted field, or anything up to the next comma.
FIELD_PATTERN = r",(" + _QUOTED + r"(?=,|\z)|[^,]*)"


def records(text: Column) -> Column:
    """Array of the CSV records of one file's text, line ends removed."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0),
        lambda r: F.regexp_replace(r, LINE_END, ""),
    )


def fields(record: Column) -> Column:
    """Array of the unquoted fields of one record (``""`` inside quotes is one quote)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            (F.length(f) >= 2) & f.startswith('"') & f.endswith('"'),
            F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def csv_records(files: DataFrame, charset: str = "UTF-8", skip_blank: bool = True) -> DataFrame:
    """One row per record of every file: ``file_path, header, record, fields``.

    ``header`` is the field array of the file's first record; ``record`` is
    the 1-based number of the data record in its file (blank lines are not
    records when ``skip_blank``). Header-only and empty files give no rows.
    """
    per_file = spread(files).select(
        "file_path",
        records(decoded(F.col("body"), charset)).alias("recs"),
    )
    if skip_blank:
        per_file = per_file.withColumn("recs", F.filter("recs", lambda r: r != ""))
    per_file = per_file.select(
        "file_path",
        fields(F.get(F.col("recs"), 0)).alias("header"),
        F.slice("recs", 2, F.greatest(F.size("recs") - 1, F.lit(0))).alias("data"),
    )
    return per_file.select(
        "file_path",
        "header",
        F.posexplode("data").alias("pos", "text"),
    ).select(
        "file_path",
        "header",
        (F.col("pos") + 1).cast("bigint").alias("record"),
        fields(F.col("text")).alias("fields"),
    )


def by_name(header: Column, values: Column, name: str, case_insensitive: bool = False) -> Column:
    """The value of the column whose header name is ``name`` (NULL when absent)."""
    if case_insensitive:
        idx = F.array_position(F.transform(header, lambda h: F.lower(F.trim(h))), name.lower())
    else:
        idx = F.array_position(header, name)
    return F.get(values, (idx - 1).cast("int"))


def by_position(values: Column, position: int) -> Column:
    """The value at 0-based ``position`` (NULL beyond the record's end)."""
    return F.get(values, position)


def header_names(files: DataFrame, charset: str = "UTF-8") -> list[str]:
    """Header of the first file (by path) that has one. Collects one line: metadata only."""
    first = (
        files.select("file_path", fields(F.get(records(decoded(F.col("body"), charset)), 0)).alias("h"))
        .filter(F.col("h").isNotNull())
        .orderBy("file_path")
        .limit(1)
        .collect()
    )
    return list(first[0]["h"]) if first else []
