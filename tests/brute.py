"""Plain-Python versions of the jobs, row by row, to check the Spark plans against.

The JSON reader here is deliberately independent of Spark's: a small
recursive-descent parser that accepts what the message parsers accept
(double- or single-quoted strings, text after the closing brace, bare NaN and
Infinity) and rejects the rest (unquoted keys or values, truncated text).
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import defaultdict
from datetime import datetime, timedelta, timezone

_NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_ESCAPES = {'"': '"', "'": "'", "\\": "\\", "/": "/", "b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t"}


class Bad(Exception):
    pass


class Raw:
    """A JSON scalar or container kept with the text Spark would give it as a string field."""

    def __init__(self, value, text):
        self.value, self.text = value, text


def _ws(s, i):
    while i < len(s) and s[i] in " \t\r\n":
        i += 1
    return i


def _string(s, i):
    quote = s[i]
    i += 1
    out = []
    while True:
        if i >= len(s):
            raise Bad("unterminated string")
        c = s[i]
        if c == quote:
            return "".join(out), i + 1
        if c == "\\":
            e = s[i + 1] if i + 1 < len(s) else ""
            if e == "u":
                code = int(s[i + 2 : i + 6], 16)
                i += 6
                if 0xD800 <= code < 0xDC00 and s[i : i + 2] == "\\u":
                    low = int(s[i + 2 : i + 6], 16)
                    code = 0x10000 + ((code - 0xD800) << 10) + (low - 0xDC00)
                    i += 6
                out.append(chr(code))
                continue
            if e not in _ESCAPES:
                raise Bad("bad escape")
            out.append(_ESCAPES[e])
            i += 2
            continue
        if ord(c) < 0x20:
            raise Bad("control character")
        out.append(c)
        i += 1


def _value(s, i):
    i = _ws(s, i)
    if i >= len(s):
        raise Bad("eof")
    c = s[i]
    if c == "{":
        obj = {}
        i = _ws(s, i + 1)
        if i < len(s) and s[i] == "}":
            return Raw(obj, "{}"), i + 1
        while True:
            i = _ws(s, i)
            if i >= len(s) or s[i] not in "\"'":
                raise Bad("key")
            key, i = _string(s, i)
            i = _ws(s, i)
            if i >= len(s) or s[i] != ":":
                raise Bad("colon")
            val, i = _value(s, i + 1)
            obj[key] = val
            i = _ws(s, i)
            if i < len(s) and s[i] == ",":
                i += 1
                continue
            if i < len(s) and s[i] == "}":
                return Raw(obj, None), i + 1
            raise Bad("object end")
    if c == "[":
        arr = []
        i = _ws(s, i + 1)
        if i < len(s) and s[i] == "]":
            return Raw(arr, "[]"), i + 1
        while True:
            val, i = _value(s, i)
            arr.append(val)
            i = _ws(s, i)
            if i < len(s) and s[i] == ",":
                i += 1
                continue
            if i < len(s) and s[i] == "]":
                return Raw(arr, None), i + 1
            raise Bad("array end")
    if c in "\"'":
        text, i = _string(s, i)
        return Raw(text, text), i
    for word, val in (("true", True), ("false", False), ("null", None)):
        if s.startswith(word, i):
            return Raw(val, word if val is not None else None), i + len(word)
    # Bare NaN and Infinity tokens are accepted, but read as text they keep
    # their quotes (so a count written that way is not a decimal number).
    for word, val, shown in (("NaN", math.nan, '"NaN"'), ("-Infinity", -math.inf, '"-Infinity"'),
                             ("+Infinity", math.inf, '"Infinity"'), ("Infinity", math.inf, '"Infinity"')):
        if s.startswith(word, i):
            return Raw(val, shown), i + len(word)
    m = _NUMBER.match(s, i)
    if m and m.group(0):
        t = m.group(0)
        text = t if m.group(2) or m.group(3) else str(int(t))
        return Raw(float(t), text), m.end()
    raise Bad("value")


def json_object(payload):
    """The payload as a dict of Raw values when it is a JSON object, else None."""
    if payload is None:
        return None
    try:
        raw, _ = _value(payload, 0)
    except (Bad, ValueError, IndexError):
        return None
    return raw.value if isinstance(raw.value, dict) else None


def _compact(raw):
    """Compact JSON text of a parsed value, as a string-typed field renders a container."""
    import json

    v = raw.value
    if isinstance(v, dict):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _compact(x) for k, x in v.items()) + "}"
    if isinstance(v, list):
        return "[" + ",".join(_compact(x) for x in v) + "]"
    if isinstance(v, str):
        return json.dumps(v, ensure_ascii=False)
    if v is None:
        return "null"
    return raw.text


def text(obj, key):
    """A field's text as a string-typed field gives it: content, digits, or None."""
    if obj is None or key not in obj:
        return None
    raw = obj[key]
    if raw.value is None:
        return None
    if isinstance(raw.value, (dict, list)):
        return _compact(raw)
    return raw.text


def as_double(t):
    """Java-like Double.parseDouble of a count text (white space trimmed), else None."""
    if t is None:
        return None
    s = t.strip()
    if s in ("NaN", "+NaN", "-NaN"):
        return math.nan
    if s in ("Infinity", "+Infinity"):
        return math.inf
    if s == "-Infinity":
        return -math.inf
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?", s):
        return None
    return float(s.rstrip("dDfF"))


def as_int32(t):
    d = as_double(t)
    if d is None or math.isnan(d) or math.isinf(d) or d != math.floor(d) or not (-(2**31) <= d <= 2**31 - 1):
        return None
    return int(d)


def window_start(ts: datetime, seconds: int) -> datetime:
    epoch = int(ts.replace(tzinfo=timezone.utc).timestamp() * 1_000_000) if ts.tzinfo is None else int(ts.timestamp() * 1_000_000)
    start = epoch - epoch % (seconds * 1_000_000)
    return datetime(1970, 1, 1) + timedelta(microseconds=start)


def naive(ts):
    if ts is None:
        return None
    return ts.astimezone(timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def words(t):
    return re.findall(r"[A-Za-z_]+", t or "")


def java_split(t):
    """Java's String.split on every code point that is not an ASCII letter or underscore."""
    if t == "":
        return [""]
    pieces = re.split(r"[^A-Za-z_]", t)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def contains_ignore_case(hay, needle):
    """Character-by-character case-insensitive containment, as Java's regionMatches does."""
    if hay is None:
        return False

    def simple(f, c):
        # Single-character case mapping, as Java's Character.toUpperCase/toLowerCase.
        r = f(c)
        if len(r) == 1:
            return r
        return r[0] if all(unicodedata.combining(x) for x in r[1:]) else c

    def same(a, b):
        ua, ub = simple(str.upper, a), simple(str.upper, b)
        return a == b or ua == ub or simple(str.lower, ua) == simple(str.lower, ub)

    n = len(needle)
    return any(all(same(hay[i + k], needle[k]) for k in range(n)) for i in range(len(hay) - n + 1)) or n == 0


def utf16_key(s):
    return s.encode("utf-16-be")


# ----------------------------------------------------------------- records


def first_arrivals(rows, key=("message_id",), arrival="received_at"):
    """Each key's first-arriving row (rows of equal arrival are identical copies here)."""
    first = {}
    for r in rows:
        k = tuple(r[c] for c in key)
        if k not in first or r[arrival] < first[k][arrival]:
            first[k] = r
    return list(first.values())


def keyed_posts(post_rows):
    out = {}
    for r in first_arrivals(post_rows):
        obj = json_object(r["data"])
        uid = text(obj, "user.id")
        if obj is None or uid is None:
            continue
        out[r["message_id"]] = (
            r["message_id"], naive(r["publish_time"]), uid, text(obj, "id"), text(obj, "source"), text(obj, "text"),
        )
    return list(out.values())


def keyed_profiles(profile_rows):
    out = {}
    for r in first_arrivals(profile_rows):
        obj = json_object(r["data"])
        uid = text(obj, "user.id")
        if obj is None or uid is None:
            continue
        counts = []
        ok = True
        for k in ("user.friends_count", "user.followers_count"):
            t = text(obj, k)
            v = as_int32(t)
            if t is not None and v is None:
                ok = False
            counts.append(v)
        if ok:
            out[r["message_id"]] = (
                r["message_id"], naive(r["publish_time"]), uid, text(obj, "user.name"), text(obj, "user.screen_name"), *counts,
            )
    return list(out.values())


def post_texts(post_rows):
    out = {}
    for r in first_arrivals(post_rows):
        obj = json_object(r["data"])
        if obj is None:
            continue
        out[r["message_id"]] = (r["message_id"], naive(r["publish_time"]), text(obj, "text") or "")
    return list(out.values())


def flat_authors(profile_rows):
    out = {}
    for r in first_arrivals(profile_rows):
        obj = json_object(r["data"])
        vals = [text(obj, k) for k in ("user.id", "user.screen_name", "user.followers_count")]
        if obj is None or any(v is None for v in vals) or as_double(vals[2]) is None:
            continue
        out[r["message_id"]] = (naive(r["publish_time"]), *vals)
    return list(out.values())


def nested_authors(kafka_rows):
    out = {}
    for r in kafka_rows:
        obj = json_object(r["value"])
        user = obj.get("user") if obj else None
        u = user.value if user is not None and isinstance(user.value, dict) else None
        vals = [text(u, k) for k in ("id", "screen_name", "followers_count")]
        if u is None or any(v is None for v in vals) or as_double(vals[2]) is None:
            continue
        out[(r["topic"], r["kafka_partition"], r["record_offset"])] = (naive(r["ts"]), *vals)
    return list(out.values())


# ---------------------------------------------------------------- reports


def windowed_word_counts(post_rows, seconds):
    counts = defaultdict(int)
    for _mid, ts, t in post_texts(post_rows):
        for w in words(t):
            counts[(window_start(ts, seconds), w)] += 1
    return [(k[0], k[1], n) for k, n in counts.items()]


def source_digests(profile_rows, post_rows, source, seconds):
    first = {}
    for _mid, ts, uid, _name, screen, _f, _g in keyed_profiles(profile_rows):
        key = (window_start(ts, seconds) if seconds else None, uid)
        cand = (ts, screen is None, screen or "")
        if key not in first or cand < first[key][0]:
            first[key] = (cand, screen)
    texts = defaultdict(list)
    for _mid, ts, uid, _id, src, t in keyed_posts(post_rows):
        if t is not None and contains_ignore_case(src, source):
            texts[(window_start(ts, seconds) if seconds else None, uid)].append(t)
    out = []
    for key, ts_list in texts.items():
        if key in first:
            out.append((key[0], key[1], first[key][1], tuple(sorted(ts_list, key=utf16_key))))
    return out
