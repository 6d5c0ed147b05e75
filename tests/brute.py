"""Plain-Python statements of the message and history-file rules, row by row,
used to check the Spark jobs on small inputs."""

from __future__ import annotations

import json
import re

from adfunnel.schemas import INTEGER_COLUMNS, MESSAGE_FIELDS, TRACKING_COLUMNS

INT_RANGES = {"IntegerType()": (-(2**31), 2**31 - 1), "LongType()": (-(2**63), 2**63 - 1)}


def _reject_constant(x):
    raise ValueError(x)


def strict_json(text):
    """The parsed value when ``text`` is strict JSON, else a sentinel."""
    try:
        return json.loads(text, parse_constant=_reject_constant)
    except (ValueError, TypeError):
        return _BAD


_BAD = object()


def uuid_canonical(raw):
    if raw is None:
        return None
    s = str(raw).replace("urn:", "").replace("uuid:", "")
    if s.startswith("{") and s.endswith("}"):
        s = s[1:-1]
    s = s.replace("-", "")
    if not re.fullmatch(r"[0-9a-fA-F]{32}", s):
        return None
    s = s.lower()
    return f"{s[:8]}-{s[8:12]}-{s[12:16]}-{s[16:20]}-{s[20:]}"


def strict_int(v, type_name):
    if v is None:
        return None
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        v = str(v)
    if isinstance(v, float):
        v = json.dumps(v)
    if not isinstance(v, str):
        return None
    t = v.strip()
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    n = int(t)
    lo, hi = INT_RANGES[type_name]
    return n if lo <= n <= hi else None


def message_reason(value):
    if value is None:
        return "null_value"
    obj = strict_json(value)
    if obj is _BAD or not isinstance(obj, dict):
        return "bad_json"
    if any(k not in obj for k in MESSAGE_FIELDS):
        return "missing_key"
    if uuid_canonical(obj["create_time"]) is None:
        return "bad_uuid"
    return None


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def decode_message(value):
    obj = json.loads(value)
    out = {}
    for k in MESSAGE_FIELDS:
        v = obj[k]
        if k == "create_time":
            out[k] = uuid_canonical(v)
        elif k in INTEGER_COLUMNS:
            out[k] = strict_int(v, repr(INTEGER_COLUMNS[k]))
        else:
            out[k] = _text(v)
    return out


def split_fields(line):
    """Split on '|' outside double-quoted fields and unwrap the quotes."""
    fields, cur, quoted, start = [], [], False, True
    i = 0
    while i < len(line):
        ch = line[i]
        if start and ch == '"':
            quoted, start = True, False
        elif quoted and ch == '"':
            quoted = False
        elif ch == "|" and not quoted:
            fields.append("".join(cur))
            cur, start = [], True
        else:
            cur.append(ch)
            start = False
        i += 1
    fields.append("".join(cur))
    return fields


def csv_reason(line_no, line):
    text = line[:-1] if line.endswith("\r") else line
    if line_no == 1 or text == "":
        return "skip"
    if text == "|".join(TRACKING_COLUMNS):
        return "header"
    f = split_fields(text)
    if len(f) != len(TRACKING_COLUMNS):
        return "field_count"
    row = dict(zip(TRACKING_COLUMNS, f))
    if row["create_time"] == "":
        return "no_create_time"
    for k, t in INTEGER_COLUMNS.items():
        if row[k] != "" and strict_int(row[k], repr(t)) is None:
            return "bad_integer"
    return None
