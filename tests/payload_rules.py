"""Plain-Python decoding of feed payloads by the message rules, for brute-force tests."""

import datetime as dt
import json
import math
import re

PRICE = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
VOLUME = re.compile(r"[+-]?\d+", re.ASCII)
STAMP = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2})(?::(\d{2})(?::(\d{2})(\.\d+)?(Z|[+-]\d{2}(?::?\d{2})?)?)?)?)?", re.ASCII
)
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


class Reject(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Reject("bad_json")
    return dict(pairs)


def _constant(_name):
    raise Reject("bad_json")


def _instant(text):
    m = STAMP.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), int((frac or ".0")[1:7].ljust(6, "0")))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        digits = zone[1:].replace(":", "")
        off = dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:4] or 0))
        t = t - sign * off
    return t


def _price(v):
    if isinstance(v, bool):
        return float(v)
    if isinstance(v, (int, float)):
        x = float(v)
    elif isinstance(v, str) and PRICE.fullmatch(v):
        x = float(v)
    else:
        return None
    return x if math.isfinite(x) else None


def _volume(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        n = v
    elif isinstance(v, float):
        if not math.isfinite(v):
            return None
        n = int(v)
    elif isinstance(v, str) and VOLUME.fullmatch(v):
        n = int(v)
    else:
        return None
    return n if LONG_MIN <= n <= LONG_MAX else None


def _text(obj, key):
    if key not in obj or obj[key] is None:
        return None
    v = obj[key]
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def decode(payload: bytes):
    """(reason, timestamp, symbol, price, volume, exchange, data_source)."""
    try:
        text = payload.decode("utf-8")
        obj, _ = json.JSONDecoder(object_pairs_hook=_pairs, parse_constant=_constant).raw_decode(text.lstrip(" \t\r\n"))
    except (UnicodeDecodeError, ValueError, Reject):
        return ("bad_json",) + (None,) * 6
    if not isinstance(obj, dict):
        return ("bad_json",) + (None,) * 6
    if "symbol" not in obj or "price" not in obj:
        return ("missing_key",) + (None,) * 6
    price = _price(obj["price"]) if obj["price"] is not None else None
    if price is None:
        return ("bad_price",) + (None,) * 6
    volume = 0 if "volume" not in obj else (_volume(obj["volume"]) if obj["volume"] is not None else None)
    if volume is None:
        return ("bad_volume",) + (None,) * 6
    ts = None
    if obj.get("timestamp") is not None:
        ts = _instant(obj["timestamp"]) if isinstance(obj["timestamp"], str) else None
        if ts is None:
            return ("bad_timestamp",) + (None,) * 6
    return (None, ts, _text(obj, "symbol"), price, volume, _text(obj, "exchange"), _text(obj, "data_source"))
