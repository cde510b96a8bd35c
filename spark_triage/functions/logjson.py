"""Decoding and encoding of the JSON log message.

A message is one UTF-8 JSON object with the keys ``timestamp``, ``user_id``,
``event_type``, ``status_code`` and ``error_message``.  Decoding uses a fixed,
declared schema (no inference) and never fails: a message that is not one
complete JSON object decodes to all-null fields, and a mistyped field decodes
to null while the other fields are kept.

Spark's JSON reader stops after the first value and ignores what follows, so
``{"a": 1} junk`` would otherwise decode.  The message is therefore parsed as
the first element of a two-element array whose second element is a sentinel;
if anything trails the message, the sentinel is not found and the message is
rejected.

The reader also turns every value of a text field into text, and fractions
into other digits than were sent.  The few messages where that could matter have
their strings and fractions marked before they are parsed, so that the value of
each field can be told by its mark.  Their sentinel says so.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_FIELDS = ["timestamp", "user_id", "event_type", "status_code", "error_message"]

_SENTINEL_KEY = "\u0000end"
_PLAIN_END = ',{"\\u0000end":1}]'
_MARKED_END = ',{"\\u0000end":2}]'
_SENTINEL_TEXT_JSON = ',"\\u0000end"]'

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("error_message", T.StringType()),
    ]
)

_WRAPPED_SCHEMA = T.ArrayType(
    T.StructType(MESSAGE_SCHEMA.fields + [T.StructField(_SENTINEL_KEY, T.IntegerType())])
)

# Strict JSON: no single quotes, no NaN/Infinity literals.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}


def message_text(value: Column) -> Column:
    """The message bytes as a string; null when they are not valid UTF-8."""
    return F.when(F.is_valid_utf8(value), value.cast("string"))


TEXT_FIELDS = [field for field in MESSAGE_FIELDS if field != "status_code"]
#: A text field, at any depth, with a fraction, a boolean, an array or an object.
_REWRITTEN = rf'"(?:{"|".join(TEXT_FIELDS)})"\s*+:\s*+(?:[tf\[{{]|-?[0-9]++[.eE])'
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
#: From the last match on: whatever comes before the next string after a colon, and that string without its first quote.
_NEXT_STRING = rf'(?s)\G((?:[^"]|{_STRING}(?!\s*+:\s*+"))*+{_STRING}\s*+:\s*+")({_STRING[1:]})'
#: The same for the next fraction outside of strings.
_NEXT_FRACTION = rf'(?s)\G((?:[^"0-9-]|{_STRING}|-?[0-9]++(?![.eE]))*+)(-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)'
_MARK = "="


def _marked(text: Column) -> Column:
    """The JSON text with ``=`` before each string value, and fractions as such strings."""
    fractions = F.regexp_replace(text, _NEXT_FRACTION, '$1"$2"')
    return F.regexp_replace(fractions, _NEXT_STRING, f"$1{_MARK}$2")


def parse_message(value: Column) -> Column:
    """The message bytes as read by the JSON reader, for ``message_fields``."""
    text = message_text(value)
    whole = F.when(text.rlike(_REWRITTEN), F.concat(_marked(text), F.lit(_MARKED_END))).otherwise(F.concat(text, F.lit(_PLAIN_END)))
    return F.from_json(F.concat(F.lit("["), whole), _WRAPPED_SCHEMA, JSON_OPTIONS)


def message_fields(parsed: Column) -> dict[str, Column]:
    """The five message fields; every field is null unless the bytes hold exactly one JSON object."""
    first, end = F.try_element_at(parsed, F.lit(1)), F.try_element_at(parsed, F.lit(2))[_SENTINEL_KEY]
    fields = {}
    for name in MESSAGE_FIELDS:
        value = first[name]
        if name in TEXT_FIELDS:
            marked = F.when(F.startswith(value, F.lit(_MARK)), F.substring(value, 2, 2**31 - 1)).when(value.rlike("^-?[0-9]+$"), value)
            value = F.when(end == 1, value).when(end == 2, marked)
        else:
            value = F.when(end.isNotNull(), value)
        fields[name] = F.when(F.size(parsed) == 2, value)
    return fields


def failure_reason(value: Column) -> Column:
    """Why a message does not decode to a JSON object, or null when it does.

    The first reason that applies: ``null``, ``empty``, ``not_utf8``,
    ``not_json`` (not one complete JSON value) or ``not_object``.
    """
    text = message_text(value)
    values = F.from_json(
        F.concat(F.lit("["), text, F.lit(_SENTINEL_TEXT_JSON)), T.ArrayType(T.StringType()), JSON_OPTIONS
    )
    one_value = F.coalesce(
        (F.size(values) == 2) & (F.try_element_at(values, F.lit(2)) == F.lit(_SENTINEL_KEY)), F.lit(False)
    )
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(F.length(value) == 0, F.lit("empty"))
        .when(~F.is_valid_utf8(value), F.lit("not_utf8"))
        .when(~one_value, F.lit("not_json"))
        .when(~text.rlike(r"^[ \t\n\r]*\{"), F.lit("not_object"))
    )


def encode_message(
    event_time: Column, user_id: Column, event_type: Column, status_code: Column, error_message: Column
) -> Column:
    """One JSON object with all five keys; nulls are written as JSON null and
    the event time as UTC ``YYYY-MM-DDTHH:MM:SS.ffffff`` (needs a UTC session)."""
    return F.to_json(
        F.struct(
            F.date_format(event_time, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp"),
            user_id.alias("user_id"),
            event_type.alias("event_type"),
            status_code.alias("status_code"),
            error_message.alias("error_message"),
        ),
        {"ignoreNullFields": "false"},
    )
