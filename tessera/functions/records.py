"""Column expressions that read one JSON Lines detection record.

A record is one JSON object ``{"meta": {<document id>: ..., ...}, "types": {<object id>:
{"type": ..., "confidence": ...}, ...}}``. These expressions parse it strictly, as a standard
JSON reader would: double quotes only, NaN and Infinity literals allowed, no trailing text, no
byte-order mark, the last of repeated keys. They also resolve the document id and coerce loose
values. Everything stays JVM-side: ``from_json`` with an explicit schema and higher-order
functions. No Python runs per row.

Values are read as JSON text, so numbers and nested values keep their spelling and order. To tell
strings from literals there, each string of a line gets a mark in front before the line is parsed:
``"7"`` becomes ``"s7"`` and ``7`` stays. The line is parsed as the value ``r`` of a wrapper whose
own keys have no mark, so whatever text follows the record can't pass for a part of the wrapper.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import strip_ws

# Keys of ``meta`` that never name a document: "types" exactly, the others in any case.
EXCLUDED_EXACT_KEY = "types"
EXCLUDED_FOLDED_KEYS = ("other", "person", "vehicle")

# Records without an eligible ``meta`` key belong to this document.
UNKNOWN_DOCUMENT = "unknown"

MARK = "s"
_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_ALL = (1 << 31) - 1
_ENTRY = f"struct<{MARK}type: string, {MARK}confidence: string>"
_TYPES = f"map<string, {_ENTRY}>"
_WRAPPER = "struct<w: map<string, {}>, _bad: string>"
RECORD_SCHEMA = _WRAPPER.format(f"struct<{MARK}meta: map<string, string>, {MARK}types: {_TYPES}>")
ANY_JSON_SCHEMA = _WRAPPER.format("string")

STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_bad",
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "allowNonNumericNumbers": "true",
}

# Python-style float text: digits with optional single underscores between them, an optional
# fraction and exponent, or inf / infinity / nan, each with an optional sign.
_DIGITS = r"\d(?:_?\d)*"
FLOAT_TEXT_PATTERN = (
    rf"(?i)^[+-]?(?:(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:e[+-]?{_DIGITS})?"
    r"|inf|infinity|nan)$"
)


def wrapped(stripped: Column) -> Column:
    """A stripped line inside the wrapper, with all of its strings marked."""
    return F.concat(F.lit('{"w":{"r":'), F.regexp_replace(stripped, _STRING, f'"{MARK}$1"'), F.lit(',"eol":{}}}'))


def parse_wrapped(text: Column) -> Column:
    """Parse a wrapped line as a record; see :func:`record` for what doesn't fit."""
    return F.from_json(text, RECORD_SCHEMA, STRICT_JSON_OPTIONS)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), lambda v: use(v)), 0)


def _value(parsed: Column) -> Column:
    """The value in the wrapper; NULL if the line is no JSON value, or has more than one."""
    return F.when(parsed["_bad"].isNull() & (F.map_keys(parsed["w"]) == F.array(F.lit("r"), F.lit("eol"))), parsed["w"]["r"])


def _any_value(text: Column) -> Column:
    return _with(F.from_json(text, ANY_JSON_SCHEMA, STRICT_JSON_OPTIONS), _value)


def last_entries(values: Column) -> Column:
    """Map entries with a repeated key reduced to the last one, as a JSON reader keeps it."""
    keys, entries, n = F.map_keys(values), F.map_entries(values), F.size(values)
    return F.when(F.size(F.array_distinct(keys)) == n, entries).otherwise(
        F.filter(entries, lambda e, i: i == n - F.array_position(F.reverse(keys), e["key"]))
    )


def _object(value: Column) -> Column:
    return value.isNull() | value.startswith("{")


def _record_by_last_keys(text: Column) -> Column:
    """A record read key by key: only the last value of a repeated key has to be of the right kind."""
    read = lambda value, schema="map<string, string>": F.from_json(value, schema, STRICT_JSON_OPTIONS)

    def from_fields(fields: Column) -> Column:
        meta, types = fields[f"{MARK}meta"], fields[f"{MARK}types"]
        return F.when(_object(meta) & _object(types), _with(last_entries(read(types)), lambda entries: from_entries(meta, entries)))

    def from_entries(meta: Column, entries: Column) -> Column:
        fit = F.coalesce(F.forall(entries, lambda e: _object(e["value"])), F.lit(True))
        types = F.map_from_entries(F.transform(entries, lambda e: F.struct(e["key"], read(e["value"], _ENTRY))))
        return F.when(fit, F.struct(read(meta).alias(f"{MARK}meta"), types.alias(f"{MARK}types")))

    return _with(
        _any_value(text),
        lambda value: F.when(value.startswith("{"), _with(F.map_from_entries(last_entries(read(value))), from_fields)),
    )


def record(text: Column, parsed: Column) -> Column:
    """The record in a wrapped line and its parse, NULL if the line is not exactly one.

    Lines that don't fit the schema are read again, as the value that doesn't may have a
    repeated key with a later one that does.
    """
    return F.coalesce(_value(parsed), F.when(parsed["_bad"].isNotNull() & text.endswith('},"eol":{}}}'), _record_by_last_keys(text)))


def bad_line_reason(stripped: Column, text: Column, found: Column) -> Column:
    """Why a line is not a record: ``blank``, ``malformed`` or ``wrong_shape``; NULL for records."""
    json = _any_value(text).isNotNull() | (stripped == "null")
    return (
        F.when(stripped == "", F.lit("blank"))
        .when(found.isNotNull(), F.lit(None).cast("string"))
        .when(json, F.lit("wrong_shape"))
        .otherwise(F.lit("malformed"))
    )


def document_id(found: Column) -> Column:
    """The first ``meta`` key of a record, in source order, that may name a document, else ``unknown``."""
    eligible = F.filter(
        F.map_keys(found[f"{MARK}meta"]),
        lambda k: (k != F.lit(MARK + EXCLUDED_EXACT_KEY)) & ~F.lower(k).isin(*(MARK + k for k in EXCLUDED_FOLDED_KEYS)),
    )
    return F.coalesce(F.substring(F.get(eligible, 0), len(MARK) + 1, _ALL), F.lit(UNKNOWN_DOCUMENT))


def is_truthy(v: Column) -> Column:
    """Truthiness of a JSON value, as marked text: null, "", zero, false, [] and {} are false."""
    return (
        F.when(v.isNull(), F.lit(False))
        .when(v.startswith(MARK), v != MARK)
        .when(v.isin("false", "[]", "{}"), F.lit(False))
        .otherwise(F.coalesce(v.try_cast("double") != 0, F.lit(True)))
    )


def type_text(v: Column) -> Column:
    """The object type: a JSON string as its value, any other JSON value as its JSON text."""
    return (
        F.when(v.startswith(MARK), F.substring(v, len(MARK) + 1, _ALL))
        # NaN and Infinity are the only literals that the parser puts into quotes.
        .when(v.startswith('"'), F.btrim(v, F.lit('"')))
        .otherwise(F.regexp_replace(v, f'"{MARK}{_STRING[1:]}', '"$1"'))
    )


# Decimal digits of all scripts, and what they stand for: number text may have any of them.
_OTHER_DIGITS = "".join(c for c in map(chr, range(128, 1 << 16)) if unicodedata.category(c) == "Nd")
_THEIR_VALUES = "".join(str(unicodedata.digit(c)) for c in _OTHER_DIGITS)


def float_from_text(s: Column) -> Column:
    """Python ``float()`` of a string: surrounding white space allowed, else NULL."""
    t = F.translate(strip_ws(s), _OTHER_DIGITS, _THEIR_VALUES)
    return F.when(t.rlike(FLOAT_TEXT_PATTERN), F.regexp_replace(t, "_", "").try_cast("double"))


def coerce_confidence(v: Column) -> Column:
    """Missing or null → 0; numbers as is; true → 1, false → 0; numeric text → its value;
    anything else → NULL. The value is marked text."""
    return (
        F.when(v.isNull() | (v == "false"), F.lit(0.0))
        .when(v == "true", F.lit(1.0))
        .when(v.startswith(MARK), float_from_text(F.substring(v, len(MARK) + 1, _ALL)))
        .otherwise(F.btrim(v, F.lit('"')).try_cast("double"))
    )


def detections(found: Column) -> Column:
    """The detections of a record as ``array<struct<object_key, object_type, confidence>>``.

    One element per ``types`` entry that is an object with a truthy ``type``.
    """
    kept = F.filter(last_entries(found[f"{MARK}types"]), lambda e: is_truthy(e["value"][f"{MARK}type"]))
    return F.transform(
        kept,
        lambda e: F.struct(
            F.substring(e["key"], len(MARK) + 1, _ALL).alias("object_key"),
            type_text(e["value"][f"{MARK}type"]).alias("object_type"),
            coerce_confidence(e["value"][f"{MARK}confidence"]).alias("confidence"),
        ),
    )


def passes_threshold(confidence: Column, min_confidence: float) -> Column:
    """Inclusive threshold in double precision; NULL and NaN never pass."""
    return confidence.isNotNull() & ~F.isnan(confidence) & (confidence >= F.lit(float(min_confidence)))


def as_float32(confidence: Column) -> Column:
    """Narrow a confidence to 32 bits, as statistics store it before averaging."""
    return confidence.cast("float")
