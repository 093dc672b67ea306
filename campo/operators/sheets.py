"""Downloaded sheets landed as text lines: a title, the column names, then data with merged cells.

Merged cells hold their value on the first line of a block only, so values are carried down.
Names and values are translated by a vocabulary of ``term_pt, term_en``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campo.functions.text import SYMBOLS, integer_text, symbols_to_zero
from campo.operators.uploads import FILL_CHUNK_LINES, fill_down
from campo.session import bounded_broadcast, translated
from campo.sources.text_files import headers, split_line

NAMES_LINE = 1


def translated_names(names: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``name, translated`` for every distinct ``name``.

    Every occurrence of a term is replaced, longer terms first and equally long ones in
    alphabetical order. A replaced term becomes a mark of private-use characters at first, so
    that no later term can match inside its translation. Symbols for missing values are no words
    and stay.
    """
    words = vocabulary.where(~F.col("term_pt").isin(list(SYMBOLS)) & (F.length("term_pt") > 0)).dropDuplicates(["term_pt"])
    term = F.struct((-F.length("term_pt")).alias("order"), "term_pt", "term_en")
    digits = lambda i: F.translate(i.cast("string"), "0123456789", "".join(map(chr, range(0xE010, 0xE01A))))
    marked = lambda t, i: t.withField("mark", F.concat(F.lit("\ue000"), digits(i), F.lit("\ue001")))
    terms = words.agg(F.transform(F.array_sort(F.collect_list(term)), marked).alias("terms"))
    marks = F.aggregate("terms", F.col("name"), lambda text, t: F.replace(text, t["term_pt"], t["mark"]))
    text = F.aggregate("terms", F.col("marks"), lambda text, t: F.replace(text, t["mark"], t["term_en"]))
    return names.select("name").distinct().crossJoin(F.broadcast(terms)).withColumn("marks", marks).select("name", text.alias("translated"))


def filled_cells(lines: DataFrame, vocabulary: DataFrame, width: int, sep: str = ";", chunk_lines: int = FILL_CHUNK_LINES) -> DataFrame:
    """``dataset, file_id, line_no`` and the first ``width`` cells ``_v0, _v1, ...`` of every data line,
    filled down and translated."""
    columns = [f"_v{i}" for i in range(width)]
    data = lines.where((F.col("line_no") > NAMES_LINE) & (F.length("line") > 0)).withColumn("_values", split_line(F.col("line"), sep))
    cells = data.select("dataset", "file_id", "line_no", *[F.nullif(F.get("_values", F.lit(i)), F.lit("")).alias(c) for i, c in enumerate(columns)])
    terms = vocabulary.select("term_pt", "term_en").dropDuplicates(["term_pt"])
    return translated(fill_down(cells, columns, chunk_lines), terms, *columns)


def territory_names(municipalities: DataFrame) -> DataFrame:
    """``name, uf, code, n_matches`` per distinct name and state, without case and outer spaces.

    ``code`` is NULL where several codes share a name, as none of them may be guessed.
    """
    keys = municipalities.select(_plain("nm_mun").alias("name"), _plain("uf").alias("uf"), F.col("cd_mun").cast("bigint").alias("code"))
    found = keys.groupBy("name", "uf").agg(F.count_distinct("code").alias("n_matches"), F.min("code").alias("code"))
    return found.select("name", "uf", F.when(F.col("n_matches") == 1, F.col("code")).alias("code"), "n_matches")


def _bare(c: Column | str) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def _plain(c: str) -> Column:
    return F.lower(_bare(c))


def livestock_cells(lines: DataFrame, vocabulary: DataFrame, municipalities: DataFrame, sep: str = ";", chunk_lines: int = FILL_CHUNK_LINES) -> DataFrame:
    """Livestock sheets as typed rows by municipality code, one per data line.

    The columns are municipality, year, variable, type and value by position. A municipality reads
    ``Name (UF)``. ``n_matches`` counts the codes of that name and state; ``code`` is set if there
    is one. Years and values that are no integers are NULL; symbols for missing values count as 0.
    """
    cells = filled_cells(lines, vocabulary, 5, sep, chunk_lines)
    place = r"(?s)^(.*)\(([^()]*)\)\s*$"
    part = lambda i: F.lower(_bare(F.when(F.col("_v0").rlike(place), F.regexp_extract("_v0", place, i))))
    named = cells.withColumns({"name": part(1), "uf": part(2)})
    found = named.join(bounded_broadcast(territory_names(municipalities)), ["name", "uf"], "left")
    return found.select(
        "dataset",
        "file_id",
        "line_no",
        "code",
        F.coalesce("n_matches", F.lit(0).cast("bigint")).alias("n_matches"),
        integer_text(_bare("_v1")).alias("year"),
        F.col("_v2").alias("variable"),
        F.col("_v3").alias("type"),
        symbols_to_zero(_bare("_v4")).alias("value"),
    )


def translate_sheets(lines: DataFrame, vocabulary: DataFrame, sep: str = ";", chunk_lines: int = FILL_CHUNK_LINES) -> DataFrame:
    """``dataset, file_id, line_no, fields`` for every data line of ``dataset, file_id, line_no, line``.

    ``fields`` maps translated column names to translated values; only whole values are
    translated. An empty or absent field takes the nearest earlier value of its column in the
    same sheet, else NULL. Where two names of a sheet become the same, the first column counts.
    Empty lines do not count, nor do fields beyond the names; a sheet without names gives no rows.
    """
    own = headers(lines, NAMES_LINE, sep)
    named = own.select("file_id", F.posexplode("header").alias("place", "name"))
    english = named.join(translated_names(named, vocabulary), "name")
    names = english.groupBy("file_id").agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "translated"))), lambda n: n["translated"]).alias("names"))
    width = own.agg(F.max(F.size("header"))).first()[0] or 1
    filled = filled_cells(lines, vocabulary, width, sep, chunk_lines)
    keys = F.array_distinct("names")
    values = F.transform(keys, lambda name: F.get("_cells", F.array_position("names", name).cast("int") - 1))
    rows = filled.join(bounded_broadcast(names), "file_id").withColumn("_cells", F.array(*[f"_v{i}" for i in range(width)]))
    return rows.select("dataset", "file_id", "line_no", F.map_from_arrays(keys, values).alias("fields"))
