"""Fields of JSON payloads of any shape and depth.

Nesting has no limit, which column expressions cannot state, so payloads are
walked in Arrow batches. Numbers keep the text that they have in the payload.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Sent to the workers by value, so that they need no copy of this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Number(str):
    """A JSON number as it is written."""


def _refuse(name: str):
    raise ValueError(f"{name} is not JSON")


def _text(value) -> str:
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, list):
        return "[" + ",".join(map(_text, value)) + "]"
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{_text(v)}" for k, v in value.items()) + "}"
    return json.dumps(value, ensure_ascii=False)


def leaves(payload: str | None) -> list[dict]:
    """Every leaf of a JSON object: keys joined by dots, values as JSON text, null for a JSON null.

    Arrays are leaves; an empty object has none. Anything that is not an object has no leaves.
    """
    try:
        top = json.loads(payload or "null", parse_int=_Number, parse_float=_Number, parse_constant=_refuse)
    except ValueError:
        return []
    found, waiting = [], [("", top)] if isinstance(top, dict) else []
    while waiting:
        key, value = waiting.pop()
        if isinstance(value, dict):
            waiting += [(f"{key}.{k}" if key else k, v) for k, v in reversed(value.items())]
        else:
            found.append({"key": key, "value": None if value is None else _text(value)})
    return found


LEAVES = T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]))


@F.pandas_udf(LEAVES)
def payload_leaves(payloads: pd.Series) -> pd.Series:
    """``leaves`` of each payload."""
    return payloads.map(leaves)


def payload_field(payload: Column, path: str, kind: str = "string") -> Column:
    """The field at ``path`` (member names joined by dots) of a JSON payload, as ``kind``.

    Null if the payload lacks the field, cannot be read or holds something that
    is no ``kind``. Works in batches and streams alike.
    """
    steps = "".join(f'["{name}"]' for name in path.split("."))
    return F.try_variant_get(F.try_parse_json(payload), f"${steps}", kind)


KINDS = ("null", "text", "number", "boolean", "array", "object")
MEMBERS = T.ArrayType(T.StructType([T.StructField("path", T.StringType()), T.StructField("kind", T.StringType())]))


def _kind(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, _Number):
        return "number"
    return {str: "text", bool: "boolean", list: "array", dict: "object"}[type(value)]


def members(payload: str | None) -> list[dict]:
    """Path and kind of every member of a JSON object and of the objects in it; arrays are not searched.

    Anything that is no readable object gives one member without path and kind.
    """
    try:
        top = json.loads(payload or "null", parse_int=_Number, parse_float=_Number, parse_constant=_refuse)
    except ValueError:
        top = None
    if not isinstance(top, dict):
        return [{"path": None, "kind": None}]
    found, waiting = [], [("", top)]
    while waiting:
        before, value = waiting.pop()
        for name, member in value.items():
            # Half of a surrogate pair is no character.
            path = before + name.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
            found.append({"path": path, "kind": _kind(member)})
            if isinstance(member, dict):
                waiting.append((f"{path}.", member))
    return found


@F.pandas_udf(MEMBERS)
def payload_members(payloads: pd.Series) -> pd.Series:
    """``members`` of each payload."""
    return payloads.map(members)
