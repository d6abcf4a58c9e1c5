"""Strict JSON checks for model answers and counter messages.

Spark's JSON readers are lenient in ways that matter here: ``try_parse_json``
accepts text after the first value and rejects repeated keys, and
``from_json`` turns ``5`` into ``"5"``.  Validity must follow the producer's
``json.loads`` (repeated keys keep the last value, only JSON white space may
surround the value), so it is decided by this Arrow-batched helper, and only
the few columns it returns cross back to the JVM.  ``NaN`` and ``Infinity``
are not JSON and are rejected.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The four string fields a model answer must carry, in record order.
RESPONSE_FIELDS = ("title", "news_origin", "resume", "transcription")
# Rejection reasons, in the order they are tested.
REASONS = ("call_failed", "bad_json", "not_object", "missing_field", "not_string")

INT64_MIN, INT64_MAX = -(2**63), 2**63 - 1


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def _whole_number(digits: str) -> int:
    """The number, or one as far from 0 as 4,000 digits allow: Python limits the digits that it converts."""
    return int(digits[:4000])


_decoder = json.JSONDecoder(parse_constant=_reject_constant, parse_int=_whole_number)
# Strings, and the brackets outside of them.
_STRUCTURE = re.compile(r'"(?:[^"\\]|\\.)*+"|[\[\]{}]', re.DOTALL)
_LEVELS = 200


def loads_strict(text: str):
    """``json.loads`` without the non-standard ``NaN``/``Infinity`` constants.

    In values nested too deeply for the decoder, what lies below every 200th
    level is checked and reads as None.
    """
    try:
        return _decoder.decode(text)
    except RecursionError:
        return _decoder.decode(_shallow(text))


def _shallow(text: str) -> str:
    """``text`` with valid containers below every 200th level replaced by null."""
    parts, depth, at = [[]], 0, 0
    for found in _STRUCTURE.finditer(text):
        if found[0] in "[{":
            if depth and depth % _LEVELS == 0:
                parts[-1].append(text[at : found.start()])
                parts.append([])
                at = found.start()
            depth += 1
        elif found[0] in "]}":
            depth -= 1
            if depth < 0:
                raise ValueError("not JSON: closed too often")
            if depth and depth % _LEVELS == 0:
                _decoder.decode("".join([*parts.pop(), text[at : found.end()]]))
                parts[-1].append("null")
                at = found.end()
    if len(parts) > 1:
        raise ValueError("not JSON: not closed")
    return "".join([*parts[0], text[at:]])


def _clean(s):
    """Make a decoded string safe for UTF-8 (lone surrogates become U+FFFD)."""
    if isinstance(s, str):
        try:
            s.encode("utf-8")
        except UnicodeEncodeError:
            return s.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    return s


def classify_response(text: str | None) -> tuple:
    """``(valid, reason, title, news_origin, resume, transcription, lenient...)``.

    The last four values are the lenient record: each field's string value or
    None, whatever the validity of the whole answer.
    """
    if text is None:
        return (False, "call_failed") + (None,) * 8
    try:
        obj = loads_strict(text)
    except ValueError:
        return (False, "bad_json") + (None,) * 8
    if not isinstance(obj, dict):
        return (False, "not_object") + (None,) * 8
    lenient = tuple(_clean(obj.get(k)) if isinstance(obj.get(k), str) else None for k in RESPONSE_FIELDS)
    if any(k not in obj for k in RESPONSE_FIELDS):
        return (False, "missing_field") + (None,) * 4 + lenient
    if any(not isinstance(obj[k], str) for k in RESPONSE_FIELDS):
        return (False, "not_string") + (None,) * 4 + lenient
    return (True, None) + lenient + lenient


RESPONSE_SCHEMA = T.StructType(
    [T.StructField("valid", T.BooleanType()), T.StructField("reason", T.StringType())]
    + [T.StructField(k, T.StringType()) for k in RESPONSE_FIELDS]
    + [T.StructField(f"lenient_{k}", T.StringType()) for k in RESPONSE_FIELDS]
)


@F.pandas_udf(RESPONSE_SCHEMA)
def _parse_responses(text: pd.Series) -> pd.DataFrame:
    rows = [classify_response(t) for t in text]
    return pd.DataFrame(rows, columns=[f.name for f in RESPONSE_SCHEMA.fields])


_parse_responses_once = _parse_responses.asNondeterministic()


def parse_response(text: Column) -> Column:
    """Struct ``valid, reason, title, news_origin, resume, transcription, lenient_*``.

    Marked non-deterministic so a filter on one field never re-runs the parse.
    """
    return _parse_responses_once(text)


@F.pandas_udf(T.StringType())
def _response_outcomes(text: pd.Series) -> pd.Series:
    return pd.Series([classify_response(t)[1] or "ok" for t in text], dtype=object)


_response_outcomes_once = _response_outcomes.asNondeterministic()


def response_outcome(text: Column) -> Column:
    """``ok`` or the rejection reason; unlike :func:`parse_response` it holds no copy of the answers' fields."""
    return _response_outcomes_once(text)


def decode_counter(text: str | None) -> tuple:
    """``(is_json, files_read, lines_read)`` of one message text.

    A counter is taken only when the text is a JSON object holding a JSON
    integer (not a boolean, float or string) under that key.
    """
    if text is None:
        return (None, None, None)
    try:
        obj = loads_strict(text)
    except ValueError:
        return (False, None, None)
    if not isinstance(obj, dict):
        return (True, None, None)

    def as_int(v):
        if isinstance(v, int) and not isinstance(v, bool) and INT64_MIN <= v <= INT64_MAX:
            return v
        return None

    return (True, as_int(obj.get("files_read")), as_int(obj.get("lines_read")))


COUNTER_SCHEMA = T.StructType(
    [
        T.StructField("is_json", T.BooleanType()),
        T.StructField("files_read", T.LongType()),
        T.StructField("lines_read", T.LongType()),
    ]
)


@F.pandas_udf(COUNTER_SCHEMA)
def _decode_counters(text: pd.Series) -> pd.DataFrame:
    rows = [decode_counter(t) for t in text]
    out = pd.DataFrame(rows, columns=["is_json", "files_read", "lines_read"])
    out["files_read"] = out["files_read"].astype("Int64")
    out["lines_read"] = out["lines_read"].astype("Int64")
    out["is_json"] = out["is_json"].astype("boolean")
    return out


_decode_counters_once = _decode_counters.asNondeterministic()


def decode_counters(text: Column) -> Column:
    """Struct ``is_json, files_read, lines_read`` of a message text column."""
    return _decode_counters_once(text)
