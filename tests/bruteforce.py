"""Plain-Python versions of the view pipeline, row by row, for cross-checks.

They follow the stated rules with the standard library (json, urllib.parse,
datetime) rather than Spark expressions, so agreement is evidence, not echo.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter
from urllib.parse import urlsplit

import pyarrow.parquet as pq

FIELDS = [
    "_id", "time_stamp", "ip", "user_agent", "resolution", "user_id_db", "device_id", "api_version",
    "store_id", "local_time", "show_recommendation", "current_url", "referrer_url", "email_address",
    "utm_source", "utm_medium", "collection", "product_id", "price", "currency", "order_id", "is_paypal",
    "viewing_product_id", "option", "cat_id", "collect_id",
]
OPTION_FIELDS = ["option_label", "option_id", "value_label", "value_id"]
INT64 = (-(2**63), 2**63 - 1)


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def not_json(name):
    raise ValueError(name)


def decode(value: bytes | None) -> dict:
    empty = {f: None for f in FIELDS}
    if not value:
        return empty
    text = value.decode("utf-8", "replace")
    try:
        obj = json.loads(text, parse_float=str, parse_constant=not_json)
    except ValueError:
        return empty
    if not isinstance(obj, dict):
        return empty
    out = dict(empty)
    for f in FIELDS:
        v = obj.get(f)
        if f == "time_stamp":
            out[f] = v if isinstance(v, int) and not isinstance(v, bool) and INT64[0] <= v <= INT64[1] else None
        elif f == "option":
            if isinstance(v, list) and all(e is None or isinstance(e, dict) for e in v):
                out[f] = [None if e is None else tuple(as_text(e.get(k)) for k in OPTION_FIELDS) for e in v]
            else:
                out[f] = None
        else:
            out[f] = as_text(v)
    return out


def country(url):
    if not url:
        return None
    try:
        netloc = urlsplit(url).netloc
    except ValueError:
        return None
    return netloc.split(".")[-1]


def host(url):
    if url is None:
        return None
    try:
        return urlsplit(url).hostname or None
    except ValueError:
        return None


def browser(ua):
    if not ua:
        return None
    if "Edg/" in ua:
        return "Edge"
    if "SamsungBrowser/" in ua:
        return "Samsung Internet"
    if "CriOS/" in ua:
        return "Chrome Mobile iOS"
    if "Firefox/" in ua:
        return "Firefox"
    if "Chrome/" in ua:
        return "Chrome Mobile" if "Mobile" in ua else "Chrome"
    if "Safari/" in ua:
        return "Mobile Safari" if "Mobile" in ua else "Safari"
    if "Trident/" in ua or "MSIE " in ua:
        return "IE"
    return "Other"


def os_family(ua):
    if not ua:
        return None
    if "Windows" in ua:
        return "Windows"
    if "iPhone" in ua or "iPad" in ua:
        return "iOS"
    if "Mac OS X" in ua:
        return "Mac OS X"
    if "Android" in ua:
        return "Android"
    if "Linux" in ua:
        return "Linux"
    return "Other"


EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def event_time(ts):
    if ts is None:
        return None
    try:
        return EPOCH + dt.timedelta(seconds=ts)
    except OverflowError:
        return None


def enrich(event: dict) -> dict:
    t = event_time(event["time_stamp"])
    return {
        "country": country(event["current_url"]),
        "time": t,
        "local_time_convert": t.strftime("%Y-%m-%d") if t else None,
        "hour": t.hour if t else None,
        "day": t.day if t else None,
        "month": t.month if t else None,
        "browser": browser(event["user_agent"]),
        "os": os_family(event["user_agent"]),
    }


def load_records(data_dir: str) -> list[dict]:
    table = pq.read_table(f"{data_dir}/view_records.parquet").to_pylist()
    rows = []
    for rec in table:
        ev = decode(rec["value"])
        rows.append({"partition": rec["partition"], "offset": rec["offset"], "timestamp": rec["timestamp"],
                     "value": rec["value"], "event": ev, "labels": enrich(ev)})
    return rows


REPORT_KEYS = {
    "view_product_today": ["product_id", "month", "day", "hour", "local_time_convert"],
    "view_country_today": ["country", "month", "day", "hour", "local_time_convert"],
    "view_referrer_today": ["referrer", "month", "day", "hour", "local_time_convert"],
    "store_view_in_country": ["country", "store_id", "month", "day", "hour", "local_time_convert"],
    "product_id_view_to_hour": ["product_id", "month", "day", "hour", "local_time_convert"],
    "browser_os_view_to_hour": ["browser", "os", "hour", "local_time_convert"],
}


def flat(row: dict) -> dict:
    ev, lab = row["event"], row["labels"]
    return {"product_id": ev["product_id"], "store_id": ev["store_id"], "referrer": ev["referrer_url"], **lab}


def report_counts(rows: list[dict], table: str) -> Counter:
    keys = REPORT_KEYS[table]
    out = Counter()
    for row in rows:
        f = flat(row)
        if f["time"] is None:
            continue
        if table in ("view_product_today", "product_id_view_to_hour") and f["product_id"] is None:
            continue
        out[tuple(f[k] for k in keys)] += 1
    return out


def price(text):
    if text is None or not re.fullmatch(r"[0-9]+([.,][0-9]+)*", text := text.strip(" ")):
        return None
    last = max(text.rfind("."), text.rfind(","))
    cents = text[last + 1 :] if last >= 0 and len(text) - last - 1 <= 2 else ""
    whole = text[:last] if cents else text
    return float(whole.replace(".", "").replace(",", "") + "." + cents)


def clean_rows(rows: list[dict]) -> list[dict]:
    """Each timed event once: its first delivery, with a parsed price and a currency code."""
    first, out = {}, []
    for r in rows:
        if r["labels"]["time"] is None:
            continue
        e = r["event"]
        order = (r["timestamp"], r["partition"], r["offset"])
        key = ("id", e["_id"]) if e["_id"] is not None else order
        if key not in first or order < first[key][0]:
            first[key] = (order, r)
    for _, r in first.values():
        e = r["event"]
        out.append({
            "partition": r["partition"], "offset": r["offset"], "event_time": r["labels"]["time"],
            **{k: e[k] for k in ("_id", "store_id", "device_id", "collection", "order_id", "current_url", "referrer_url")},
            "product_id": (e["product_id"] or "").strip(" ") or None, "price": price(e["price"]),
            "currency": {"€": "EUR", "£": "GBP", "": None}.get(e["currency"], e["currency"]),
        })
    return out
