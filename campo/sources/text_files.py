"""Delimited text files landed as physical lines: fields by name, whatever each file's header.

Lines are ``(dataset, file_id, line_no, line)``. Fields may be quoted with ``"``, doubled inside.
A line is split by one regular expression inside the JVM, so it can have any number of fields.
Each file's header is read once and says where its lines keep each column of the dataset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campo.functions.text import missing_to_null, token_literals
from campo.session import bounded_broadcast, computed_once


def split_line(line: Column, sep: str = ";") -> Column:
    """The fields of a line, quotes removed; empty fields are empty text."""
    mark = "".join(f"\\x{{{ord(c):x}}}" for c in sep)
    quoted = r'"[^"]*(?:""[^"]*)*"'
    fields = F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(f"{mark}({quoted}(?={mark}|$)|(?:(?!{mark})[\\s\\S])*)"), F.lit(1))
    unquoted = lambda f: F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    return F.transform(fields, lambda f: F.when(f.rlike(f"^{quoted}$"), unquoted(f)).otherwise(f))


def headers(lines: DataFrame, line_no: int = 0, sep: str = ";") -> DataFrame:
    """``dataset, file_id, header``: the column names of every file."""
    return lines.where(F.col("line_no") == line_no).select("dataset", "file_id", split_line(F.col("line"), sep).alias("header"))


def named_lines(lines: DataFrame, sep: str = ";") -> DataFrame:
    """``dataset, file_id, line_no, n_extra, fields`` for every data line that is not empty.

    ``fields`` maps every column of the dataset, that is each name in any of its headers, to the
    line's text. Missing-value tokens, columns that the file lacks and fields that a short line
    lacks are NULL. Where a header repeats a name, its first column counts. ``n_extra`` tells how
    many fields a line has beyond its header; a file without a header has only such.
    """
    own = headers(lines, 0, sep)
    columns = own.select("dataset", F.explode("header").alias("name")).groupBy("dataset").agg(F.array_sort(F.collect_set("name")).alias("columns"))
    places = F.transform("columns", lambda name: F.array_position("header", name).cast("int"))
    files = own.join(columns, "dataset").select("file_id", "columns", places.alias("places"), F.size("header").alias("width"))
    data = lines.where((F.col("line_no") > 0) & (F.length("line") > 0)).join(bounded_broadcast(files), "file_id", "left")
    data = computed_once(data, values=split_line(F.col("line"), sep))
    tokens = token_literals()
    fields = F.transform("places", lambda place: missing_to_null(F.get("values", place - 1), tokens))
    n_extra = F.greatest(F.size("values") - F.coalesce("width", F.lit(0)), F.lit(0))
    return data.select("dataset", "file_id", "line_no", n_extra.alias("n_extra"), F.map_from_arrays("columns", fields).alias("fields"))


def column_types(rows: DataFrame) -> DataFrame:
    """``dataset, name, type`` that holds all values of a column over all files of its dataset.

    ``bigint`` if all are 64-bit integers, else ``double`` if all are decimal numbers with a dot,
    else ``string``; surrounding spaces do not count. A column without values is ``double``.
    """
    cells = rows.select("dataset", F.explode("fields").alias("name", "value"))
    value = F.trim("value")
    whole = value.rlike(r"^[+-]?[0-9]+$") & value.try_cast("bigint").isNotNull()
    decimal = value.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")
    found = cells.groupBy("dataset", "name").agg(F.bool_and(F.when(value.isNotNull(), whole)).alias("whole"), F.bool_and(decimal).alias("decimal"))
    kind = F.when(F.col("whole"), "bigint").when(F.coalesce("decimal", F.lit(True)), "double").otherwise("string")
    return found.select("dataset", "name", kind.alias("type"))
