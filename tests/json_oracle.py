"""Brute-force, single-machine judges of log lines and catalogue documents,
written directly from the load rules with Python's json module. Used only by the
tests to check the Spark loads row for row on small inputs."""

from __future__ import annotations

import json
import math
import re

NUMBER_TEXT = re.compile(r"-?(?:0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")

LOG_COLUMNS = [
    ("artist", "str"), ("auth", "str"), ("firstName", "str"), ("gender", "str"),
    ("itemInSession", "i16"), ("lastName", "str"), ("length", "f64"), ("level", "str"),
    ("location", "str"), ("method", "str"), ("page", "str"), ("registration", "f64"),
    ("sessionId", "i32"), ("song", "str"), ("status", "i16"), ("ts", "i64"),
    ("userAgent", "str"), ("userId", "i32"),
]
SONG_COLUMNS = [
    ("num_songs", "i32"), ("artist_id", "str"), ("artist_latitude", "f64"),
    ("artist_longitude", "f64"), ("artist_location", "str"), ("artist_name", "str"),
    ("song_id", "str"), ("title", "str"), ("duration", "f64"), ("year", "i16"),
]
_RANGES = {"i16": 2**15, "i32": 2**31, "i64": 2**63}


class Bad(Exception):
    pass


def _reject_constant(name):
    raise ValueError(name)


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def parse_one(text: str):
    """The single strict-JSON value of `text`, or raise ValueError."""
    return json.loads(text, parse_constant=_reject_constant, object_pairs_hook=_no_dupes)


def convert(value, kind):
    from decimal import Decimal, InvalidOperation
    if value is None:
        return None
    if kind == "str":
        if isinstance(value, str):
            return value
        return json.dumps(value) if isinstance(value, (dict, list)) else (
            "true" if value is True else "false" if value is False else str(value))
    if isinstance(value, bool) or not isinstance(value, (int, float, str)):
        raise Bad()
    if isinstance(value, str):
        if value == "":
            return None
        if not NUMBER_TEXT.fullmatch(value):
            raise Bad()
        text = value
    else:
        text = repr(value)
    if kind == "f64":
        f = float(text)
        if math.isinf(f) or math.isnan(f):
            raise Bad()
        return f
    try:
        d = Decimal(text)
    except InvalidOperation:
        raise Bad()
    if d != d.to_integral_value():
        raise Bad()
    i = int(d)
    if not -_RANGES[kind] <= i < _RANGES[kind]:
        raise Bad()
    return i


def _key_of(path: str) -> str:
    m = re.fullmatch(r"\$\['(.*)'\]", path) or re.fullmatch(r"\$\.(.*)", path)
    return m.group(1)


def judge_line(line: str, paths: list[str]):
    """None for blank lines, else (reason or None, typed row or None)."""
    t = line.strip(" \t\r\n\f\v")
    if not t:
        return None
    try:
        v = parse_one(t)
    except ValueError:
        return ("malformed", None)
    if not isinstance(v, dict):
        return ("not_object", None)
    row = []
    try:
        for (name, kind), path in zip(LOG_COLUMNS, paths):
            row.append(convert(v.get(_key_of(path)), kind))
    except Bad:
        return ("bad_value", None)
    return (None, tuple(row))


def judge_doc(doc: str):
    """(reason or None, list of typed rows)."""
    t = doc.strip(" \t\r\n\f\v")
    values = None
    try:
        values = [(t, parse_one(t))]
    except ValueError:
        lines = [x.strip(" \t\r\n\f\v") for x in doc.split("\n")]
        lines = [x for x in lines if x]
        try:
            values = [(x, parse_one(x)) for x in lines] if lines else None
        except ValueError:
            values = None
    if values is None:
        return ("malformed", [])
    if any(not isinstance(v, dict) for _, v in values):
        return ("not_object", [])
    rows = []
    try:
        for _, v in values:
            rows.append(tuple(convert(v.get(n), k) for n, k in SONG_COLUMNS))
    except Bad:
        return ("bad_value", [])
    return (None, rows)
