"""Clean raw source strings and cast them to typed values.

Whitespace is trimmed, and placeholders and unparseable text become null. A value that its column
cannot represent, such as 30 February or an overflowing price, is *invalid*. The expressions never
raise on bad input.

A column's ``kind`` is its target Spark type; ``VarcharType(n)`` means a string truncated to ``n``
characters. Nearly all values are already clean, so each expression starts with a cheap fast-path
check and applies the full rules only to the rest.
"""

import re
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    VarcharType,
)

from propmart.functions.quoting import literal, literals

# Unicode whitespace, plus the separator control characters U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
NO_BREAK_SPACE = "\xa0"

# Missing-value tokens written by export tools. Case-sensitive: "null" and "NA" are ordinary text.
NULL_TOKENS = ("", "nan", "NaN", "NULL", "None")

NUMBER_PATTERN = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
DATE_PATTERN = "^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_DATE = "yyyy-MM-dd"

_NULL_TOKENS_SQL = literals(NULL_TOKENS)
_DATE_PART = "y+|M+|d+"
_PLAIN_DECIMAL = r"^-?[0-9]{1,18}+[.]?+[0-9]{0,18}+\z"
_PLAIN_INTEGER = r"^[0-9]{1,9}+\z"


@dataclass(frozen=True)
class FormattedDate(DataType):
    """Date type with a custom ``layout``: yyyy, MM and dd in any order, plus literal text."""

    layout: str

    def __post_init__(self) -> None:
        if sorted(re.findall(_DATE_PART, self.layout)) != sorted(ISO_DATE.split("-")):
            raise ValueError(
                f"a date format needs yyyy, MM and dd once each: {self.layout}"
            )

    def as_iso(self, text: str) -> str:
        """Reformat ``text`` as yyyy-MM-dd, or return null if it does not match the layout."""
        parts = re.findall(_DATE_PART, self.layout)
        regex = re.sub(
            _DATE_PART, lambda m: f"([0-9]{{{len(m[0])}}})", re.escape(self.layout)
        )
        replacement = "-".join(
            f"${parts.index(part) + 1}" for part in ISO_DATE.split("-")
        )
        trimmed = _strip_whitespace(text)
        pattern = literal(rf"\A{regex}\z")
        return f"if({trimmed} RLIKE {pattern}, regexp_replace({trimmed}, {pattern}, '{replacement}'), NULL)"


def is_text(kind: DataType) -> bool:
    """Return whether ``kind`` is a string type. String values are never invalid."""
    return isinstance(kind, (VarcharType, StringType))


def cleaned(text: str, kind: DataType) -> str:
    """Clean ``text`` and cast it to ``kind``; missing, unparseable or invalid values become null.

    Decimals accept a decimal comma and round half away from zero. Integers truncate toward zero.
    Dates must be ``yyyy-MM-dd`` unless ``kind`` is a ``FormattedDate``.
    """
    match kind:
        case StringType():
            return _trim_to_null(text)
        case VarcharType():
            is_clean = (
                f"octet_length({text}) <= {kind.length} AND {_is_clean_text(text)}"
            )
            return f"if({is_clean}, {text}, substring({_trim_to_null(text)}, 1, {kind.length}))"
        case DecimalType():
            number = f"if({text} RLIKE r'{_PLAIN_DECIMAL}', {text}, {_normalize_number(text, kind)})"
            return f"try_cast({number} AS {kind.simpleString()})"
        case IntegerType():
            truncated = _bind_variable(
                _normalize_number(text, kind), "_stated", _integer_part("_stated")
            )
            return f"if({text} RLIKE r'{_PLAIN_INTEGER}', try_cast({text} AS INT), {truncated})"
        case DateType():
            date_text = (
                f"if(octet_length({text}) = 10, {text}, {_strip_whitespace(text)})"
            )
            return f"try_cast(nullif(regexp_extract({date_text}, '{DATE_PATTERN}', 0), '') AS DATE)"
        case FormattedDate():
            return _bind_variable(
                kind.as_iso(text), "_day", cleaned("_day", DateType())
            )
    raise TypeError(f"cannot clean text into {kind.simpleString()}")


def is_invalid(text: str, value: str, kind: DataType) -> str:
    """Check whether ``text`` contains a value but its cleaned ``value`` is null."""
    if is_text(kind):
        return "false"
    is_date = isinstance(kind, (DateType, FormattedDate))
    normalized = _trim_to_null(text) if is_date else _normalize_number(text, kind)
    return f"({value} IS NULL AND {normalized} IS NOT NULL)"


def is_cut(text: str, kind: DataType) -> str:
    """Check whether the trimmed ``text`` exceeds its column length and would be truncated."""
    if not isinstance(kind, VarcharType):
        return "false"
    return f"(octet_length({text}) > {kind.length} AND length({_strip_whitespace(text)}) > {kind.length})"


def _is_clean_text(text: str) -> str:
    """Check that ``text`` starts and ends with visible ASCII characters and is not a null token."""
    last_byte = f"substring(binary({text}), -1)"
    has_visible_ends = f"{text} >= '!' AND {text} < '~' AND {last_byte} >= X'21' AND {last_byte} < X'7E'"
    return f"{has_visible_ends} AND {text} NOT IN ({_NULL_TOKENS_SQL})"


def _trim_to_null(text: str) -> str:
    """Trim ``text`` and convert null tokens to null."""
    null_if_token = f"if(_bare IN ({_NULL_TOKENS_SQL}), NULL, _bare)"
    return f"CASE WHEN {text} != '' THEN {_bind_variable(_strip_whitespace(text), '_bare', null_if_token)} END"


def _normalize_number(text: str, kind: DataType) -> str:
    """Normalize ``text`` for a decimal cast, or return null if it is not a finite number."""
    stripped = f"replace(replace({_strip_whitespace(text)}, ' ', ''), {literal(NO_BREAK_SPACE)}, '')"
    if isinstance(kind, DecimalType):
        stripped = f"replace({stripped}, ',', '.')"
    # Replace near-zero values with 0, because the cast cannot handle "0e99" or "1e-999999999".
    validated = f"""CASE WHEN NOT _number RLIKE '{NUMBER_PATTERN}' THEN NULL
                       WHEN abs(double(_number)) < 1e-40 THEN '0'
                       WHEN abs(double(_number)) < double('Infinity') THEN _number END"""
    return f"CASE WHEN {text} != '' THEN {_bind_variable(stripped, '_number', validated)} END"


def _integer_part(number: str) -> str:
    """Extract the integer part of ``number`` without intermediate rounding."""
    sign, integer, fraction, exponent = (
        f"regexp_extract({number}, '([+-]?)([0-9]*)[.]?([0-9]*)[eE]?(.*)', {group})"
        for group in (1, 2, 3, 4)
    )
    decimal_pos = f"length({integer}) + coalesce(try_cast({exponent} AS INT), 0)"
    return f"try_cast({sign} || '0' || rpad({integer} || {fraction}, {decimal_pos}, '0') AS INT)"


def _strip_whitespace(text: str) -> str:
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def _bind_variable(value: str, name: str, expr: str) -> str:
    """Bind ``value`` to the variable ``name`` within ``expr``.

    Besides evaluating ``value`` only once, the lambda makes Spark generate one small method per
    column. When codegen fuses even a few columns into one method, it exceeds the JVM's JIT size
    limit and runs three to five times slower.
    """
    return f"transform(array({value}), {name} -> {expr})[0]"
