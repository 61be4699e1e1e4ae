"""Plain-Python statements of the log-line rules, for checking the Spark
implementation on small tables."""

from __future__ import annotations

import json

from churnscope import schema as S
from churnscope.sources.log_lines import KEYS, REQUIRED


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def _is_number(v) -> bool:
    return (isinstance(v, (int, float)) and not isinstance(v, bool))


def classify(line: str):
    """(reason or None, event tuple or None) of one raw line."""
    try:
        obj = json.loads(line)
    except (ValueError, TypeError):
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    for key in REQUIRED:
        if obj.get(key) is None:
            return "missing_field", None
    for key, _, kind in KEYS:
        v = obj.get(key)
        if v is None:
            continue
        ok = {"int64": _is_int, "int32": _is_int, "string": lambda x: isinstance(x, str), "number": _is_number}[kind](v)
        if not ok:
            return "bad_type", None
    if obj["page"] not in S.PAGES:
        return "bad_value", None
    if obj.get("length") is not None and obj["length"] < 0:
        return "bad_value", None
    for key, _, kind in KEYS:
        if kind == "int32" and not (-(2**31) <= obj[key] < 2**31):
            return "bad_value", None
    event = []
    for key, _, kind in KEYS:
        v = obj.get(key)
        if kind == "number" and v is not None:
            v = float(v)
        event.append(v)
    return None, tuple(event)
