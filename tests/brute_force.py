"""Plain-Python statement of the ingest rules, used to check the Spark operators.

Everything here runs row by row on small inputs read with DuckDB; it is a
test reference only.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import duckdb

ISO = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?: ([0-9]{1,2}):([0-9]{2}):([0-9]{2}))?$")
US = re.compile(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{1,2}):([0-9]{2}):([0-9]{2}))?$")
NUM = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
MEASURES = {
    "gmv": "GMV",
    "rides": "Rides",
    "total_pings": "Total Pings",
    "accepted_pings": "Accepted Pings",
    "rider_busy_pings": "Rider Busy Pings",
    "rider_rejected": "Rider Rejected",
    "net_orders": "Net Orders",
    "login_hrs": "LoginHrs",
}


def load(folder):
    con = duckdb.connect()
    tabs = con.execute(f"SELECT * FROM '{folder}/yard_tabs.parquet'").fetchall()
    tcols = [d[0] for d in con.description]
    rows = con.execute(f"SELECT * FROM '{folder}/tab_rows.parquet'").fetchall()
    rcols = [d[0] for d in con.description]
    return [dict(zip(tcols, t)) for t in tabs], [dict(zip(rcols, r)) for r in rows]


def route(title):
    name = title.lower().strip().replace("\n", "").replace("\xa0", "")
    if "yard ops" not in name:
        return name, None
    for token, city in (("blr", "bangalore"), ("chn", "chennai"), ("hyd", "hyderabad")):
        if token in name:
            return name, city
    return name, None


def repair(cells):
    seen, taken, names = {}, set(), []
    for pos, raw in enumerate(cells):
        name = (raw or "").strip() or f"col_{pos}"
        count = seen.get(name.lower(), 0)
        seen[name.lower()] = count + 1
        if count:
            name = f"{name}_{count}"
        while name.lower() in taken:
            count = seen.get(name.lower(), 0) or 1
            seen[name.lower()] = count + 1
            name = f"{name}_{count}"
        taken.add(name.lower())
        names.append(name)
    return names


def parse_date(text):
    text = text.strip()
    for pattern, (y, m, d) in ((ISO, (1, 2, 3)), (US, (3, 1, 2))):
        g = pattern.match(text)
        if g:
            hh, mm, ss = (int(g.group(i)) if g.group(i) else 0 for i in (4, 5, 6))
            try:
                return dt.datetime(int(g.group(y)), int(g.group(m)), int(g.group(d)), hh, mm, ss)
            except ValueError:
                return None
    return None


def number(text):
    if text is None:
        return Decimal(0)
    text = text.strip()
    if not NUM.match(text):
        return Decimal(0)
    try:
        value = Decimal(text).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return Decimal(0)
    return value if abs(value) < Decimal(10) ** 12 else Decimal(0)


def catalog(tabs):
    out = {}
    for t in tabs:
        name, city = route(t["title"])
        names = repair(t["header"]) if t["header"] else []
        out[t["tab_id"]] = dict(t, name=name, city=city, names=names, loadable=city is not None and "DATE" in names and "Mobile" in names)
    return out


def cell(row, names, field):
    if field not in names:
        return None
    i = names.index(field)
    return row["cells"][i] if i < len(row["cells"]) else ""


def distinct_rows(rows):
    seen = {}
    for r in rows:
        seen.setdefault((r["tab_id"], r["row_ord"]), r)
    return list(seen.values())


def usable(tabs, rows):
    cat = catalog(tabs)
    out = []
    for r in distinct_rows(rows):
        t = cat.get(r["tab_id"])
        if t and t["loadable"]:
            date_text = cell(r, t["names"], "DATE")
            out.append(
                dict(
                    tab_id=r["tab_id"],
                    row_ord=r["row_ord"],
                    order=(t["workbook_id"], t["tab_ord"], r["row_ord"], r["tab_id"]),
                    city=t["city"],
                    mobile=cell(r, t["names"], "Mobile"),
                    date_text=date_text,
                    ts=parse_date(date_text),
                    synced_at=r["synced_at"],
                    cells=r["cells"],
                    **{m: number(cell(r, t["names"], h)) for m, h in MEASURES.items()},
                )
            )
    return out


def clean(tabs, rows):
    """(mobile, ts) -> winning usable row."""
    best = {}
    for r in usable(tabs, rows):
        if r["ts"] is None:
            continue
        key = (r["mobile"], r["ts"])
        if key not in best or r["order"] < best[key]["order"]:
            best[key] = r
    return best


def quarantine(tabs, rows):
    cat = catalog(tabs)
    winners = {(r["tab_id"], r["row_ord"]) for r in clean(tabs, rows).values()}
    out = {}
    for r in distinct_rows(rows):
        t = cat.get(r["tab_id"])
        key = (r["tab_id"], r["row_ord"])
        if t is None or t["city"] is None:
            out[key] = "unrouted_tab"
        elif not t["loadable"]:
            out[key] = "missing_column"
        elif parse_date(cell(r, t["names"], "DATE")) is None:
            out[key] = "bad_date"
        elif key not in winners:
            out[key] = "duplicate"
    return out
