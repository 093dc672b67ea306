"""Parsing of landed text into typed values, as JVM-side Column expressions.

Every function here maps Column -> Column and stays inside whole-stage codegen: no
Python UDF is involved. Parsers are lenient (``try_cast`` behind a syntax check), so a
bad value becomes NULL instead of failing the job, and each has a companion predicate
that tells a genuine NULL apart from a value that failed to parse.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that a typed CSV reader turns into NULL: the default missing-value tokens of
# the pandas CSV reader, which the original uploads relied on.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Special symbols of the statistics APIs in place of a number, with their meaning.
SYMBOLS = {
    "-": "zero",
    "..": "not_applicable",
    "...": "unavailable",
    "X": "withheld",
}

DECIMAL_MAX = "decimal(38,10)"

# A plain decimal number: optional sign, digits with at most one dot, optional exponent.
_DECIMAL_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_INTEGER_RE = r"^[+-]?[0-9]+$"


def json_array(c: Column) -> Column:
    """True where a text is one JSON array from end to end, give or take JSON white space.

    Spark's parser stops after the first value and ignores what follows. A text whose only
    closing bracket is its last character leaves no room for more; any other must also be the
    only element of an array and the only field of an object.
    """
    bare = F.btrim(c, F.lit(" \t\r\n"))
    strict = {"allowSingleQuotes": "false"}
    element = F.size(F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<string>", strict)) == 1
    field = F.from_json(F.concat(F.lit('{"a":'), c, F.lit("}")), "a string", strict)["a"].isNotNull()
    return bare.startswith("[") & F.when(F.instr(bare, "]") == F.length(bare), True).otherwise(F.coalesce(bare.endswith("]") & element & field, F.lit(False)))


# Latin letters with marks, and the plain letters that they decompose to.
ACCENTED = {c: unicodedata.normalize("NFD", c)[0] for c in map(chr, range(0xC0, 0x250)) if len(unicodedata.normalize("NFD", c)) > 1}


def without_accents(c: Column) -> Column:
    """Text with the marks of its Latin letters dropped: 'AÇÚCAR' -> 'ACUCAR'."""
    return F.regexp_replace(F.translate(c, "".join(ACCENTED), "".join(ACCENTED.values())), r"\p{M}", "")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: Column | str, tokens: tuple[str, ...] | list[Column] = MISSING_TOKENS) -> Column:
    """Cell text, or NULL when it is one of the missing-value tokens.

    ``tokens`` may be literal Columns built once with :func:`token_literals`, which keeps
    wide projections from creating the same literals once per column.
    """
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def token_literals(tokens: tuple[str, ...] = MISSING_TOKENS) -> list[Column]:
    """The missing-value tokens as literal Columns, for reuse across many columns."""
    return [F.lit(t) for t in tokens]


def blank_to_null(c: Column | str) -> Column:
    """NULL for a value of exactly one space; nothing else is trimmed."""
    c = _col(c)
    return F.when(c != F.lit(" "), c)


def is_integer_text(c: Column | str, bits: int = 32) -> Column:
    """True when the text, trimmed of spaces, is an integer that fits in ``bits``."""
    t = F.trim(_col(c))
    target = "int" if bits == 32 else "bigint"
    return t.rlike(_INTEGER_RE) & t.try_cast(target).isNotNull()


def integer_text(c: Column | str, bits: int = 32) -> Column:
    """Strict integer parse of trimmed text: '02022' -> 2022; '2021.0', '2020/21' -> NULL."""
    t = F.trim(_col(c))
    target = "int" if bits == 32 else "bigint"
    return F.when(t.rlike(_INTEGER_RE), t.try_cast(target))


def long_text(c: Column | str) -> Column:
    """Strict 64-bit integer parse of trimmed text."""
    return integer_text(c, bits=64)


def is_decimal_text(c: Column | str) -> Column:
    """True when the text, with every ',' read as '.', and trimmed, is a decimal number."""
    t = F.trim(F.replace(_col(c), F.lit(","), F.lit(".")))
    return t.rlike(_DECIMAL_RE)


def decimal_comma(c: Column | str, dtype: str = DECIMAL_MAX) -> Column:
    """Decimal-comma text as a decimal: '1,5' -> 1.5, ',5' -> 0.5, '1.234' -> 1.234,
    '1,5E-3' -> 0.0015. A thousands separator ('1.234,5') does not parse and gives NULL."""
    t = F.trim(F.replace(_col(c), F.lit(","), F.lit(".")))
    return F.when(t.rlike(_DECIMAL_RE), t.try_cast(dtype))


def decimal_comma_failed(c: Column | str, dtype: str = DECIMAL_MAX) -> Column:
    """True when a non-NULL text does not parse with :func:`decimal_comma`."""
    c = _col(c)
    return c.isNotNull() & decimal_comma(c, dtype).isNull()


def symbols_to_zero(c: Column | str) -> Column:
    """Value text as a 64-bit integer, the special symbols counting as 0."""
    c = _col(c)
    return F.when(c.isin(list(SYMBOLS)), F.lit(0).cast("bigint")).otherwise(long_text(c))


def symbol_flag(c: Column | str) -> Column:
    """What a non-integer value text meant: the symbol's meaning, 'unparsed' otherwise,
    NULL for integers and NULL input."""
    c = _col(c)
    expr = F.when(c.isNull(), F.lit(None).cast("string"))
    for sym, meaning in SYMBOLS.items():
        expr = expr.when(c == F.lit(sym), F.lit(meaning))
    return expr.when(~is_integer_text(c, 64), F.lit("unparsed"))
