"""Column expressions for reading fields out of JSON payloads.

Payloads are parsed with ``from_json`` against an explicit schema whose fields
are all strings: a string field keeps its content, a number keeps its spelling
(19-digit ids and ``2.50e2`` survive intact), and an object or array becomes its JSON text.
A hidden corrupt-record field tells a payload that is not a JSON object
(truncated, empty, ``null``, an array, plain text) from one that is.
Single-quoted JSON and text after the closing brace are accepted.  Bare
``NaN`` and ``Infinity`` tokens (not standard JSON) are accepted too, but read
as text they keep quotes, so a count written that way is not a number.

Dotted names such as ``user.id`` are literal top-level keys, not paths, so
they are read with ``getField`` right after parsing and renamed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_FIELD = "_corrupt_payload"
_PARSE_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT_FIELD, "mode": "PERMISSIVE"}

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def object_schema(fields: Sequence[str | tuple[str, T.DataType]]) -> T.StructType:
    """A from_json schema of the given top-level keys plus the corrupt marker."""
    struct_fields = []
    for field in fields:
        name, dtype = (field, T.StringType()) if isinstance(field, str) else field
        struct_fields.append(T.StructField(name, dtype, True))
    struct_fields.append(T.StructField(CORRUPT_FIELD, T.StringType(), True))
    return T.StructType(struct_fields)


# A JSON number with a fraction or an exponent, up to the end of its field.
_FRACTIONAL = r"-?+(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?+\d++)?+|[eE][+-]?+\d++)(?=\s*+[,}])"
_STRING = r""""(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'"""


def _leaf_names(schema: T.StructType) -> list[str]:
    nested = [_leaf_names(f.dataType) if isinstance(f.dataType, T.StructType) else [f.name] for f in schema]
    return [name for names in nested for name in names]


def _as_written(payload: Column, schema: T.StructType) -> Column:
    """The payload with quotes around the fractional numbers of the schema's fields.

    The parser rewrites such numbers when it reads them as text (``2.50e2`` as
    ``250.0``), but leaves strings alone.  Matches follow each other without a
    gap and pass over whole strings, so text that looks like a field is safe.
    """
    names = "|".join(re.escape(name) for name in _leaf_names(schema))
    field = rf"""["'](?:{names})["']\s*+:\s*+"""
    unquoted = rf"(?s)\G((?:[^\"']++|(?!{field}{_FRACTIONAL})(?:{_STRING}))*+)({field})({_FRACTIONAL})"
    return F.when(payload.rlike(rf":\s*+{_FRACTIONAL}"), F.regexp_replace(payload, unquoted, '$1$2"$3"')).otherwise(payload)


def parse_object(payload: Column | str, fields: Sequence[str | tuple[str, T.DataType]]) -> Column:
    """Parse a JSON payload into a struct of the named top-level keys."""
    schema = object_schema(fields)
    return F.from_json(_as_written(F.col(payload) if isinstance(payload, str) else payload, schema), schema, _PARSE_OPTIONS)


def is_json_object(parsed: Column) -> Column:
    """True when the parsed payload was a JSON object (never null)."""
    return F.coalesce(parsed.isNotNull() & parsed.getField(CORRUPT_FIELD).isNull(), F.lit(False))


# Special values, spelled as Java's Double.parseDouble accepts them.
JAVA_SPECIAL_NUMBER = "^[+-]?(NaN|Infinity)$"
# Special values Spark's cast also accepts, in any case and abbreviated.
ANY_SPECIAL_NUMBER = "(?i)^[+-]?(nan|inf|infinity)$"


def decimal_value(text: Column) -> Column:
    """The text read as a double, surrounding white space allowed; null if not numeric.

    ``NaN`` and ``Infinity`` (optionally signed) read as numbers, as Java's
    ``Double.parseDouble`` reads them; other spellings such as ``inf`` or
    ``nan`` do not.  Callers that compare counts exclude NaN themselves.
    """
    trimmed = F.trim(text)
    java_spelling = ~trimmed.rlike(ANY_SPECIAL_NUMBER) | trimmed.rlike(JAVA_SPECIAL_NUMBER)
    return F.when(java_spelling, text.try_cast(T.DoubleType()))


def is_decimal(text: Column) -> Column:
    """True when the text reads as a decimal number (never null)."""
    return F.coalesce(decimal_value(text).isNotNull(), F.lit(False))


def whole_int32_value(text: Column) -> Column:
    """The text as a 32-bit integer when it is a whole number in range, else null.

    Accepts ``201``, ``"201"``, ``201.0``, ``"201e0"`` and ``" 12 "``; rejects
    ``"abc"``, ``""``, ``"NaN"``, ``"1,024"``, ``3.5`` and values beyond 32 bits.
    """
    d = decimal_value(text)
    whole = (~F.isnan(d)) & (d == F.floor(d)) & (d >= F.lit(float(INT32_MIN))) & (d <= F.lit(float(INT32_MAX)))
    return F.when(whole, d.cast(T.IntegerType()))


def is_absent_or_int32(text: Column) -> Column:
    """True when a count field is absent/null or a valid 32-bit whole number."""
    return F.coalesce(text.isNull() | whole_int32_value(text).isNotNull(), F.lit(False))
