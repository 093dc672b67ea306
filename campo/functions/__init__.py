"""Column-level parsing functions for landed text."""

from campo.functions.text import (
    MISSING_TOKENS,
    SYMBOLS,
    blank_to_null,
    decimal_comma,
    decimal_comma_failed,
    integer_text,
    is_decimal_text,
    is_integer_text,
    long_text,
    missing_to_null,
    symbol_flag,
    symbols_to_zero,
)

__all__ = [
    "MISSING_TOKENS",
    "SYMBOLS",
    "blank_to_null",
    "decimal_comma",
    "decimal_comma_failed",
    "integer_text",
    "is_decimal_text",
    "is_integer_text",
    "long_text",
    "missing_to_null",
    "symbol_flag",
    "symbols_to_zero",
]
