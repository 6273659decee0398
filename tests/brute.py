"""Brute-force, one-run-at-a-time versions of the shop's silver merges.

They read the landed Parquet tables with DuckDB and apply the daily runs in
order with plain Python dictionaries, exactly as the merge rules are worded, so
the distributed single-pass merges can be checked against them.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import duckdb


def rows(data_dir: str, table: str) -> list[dict]:
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    names = [d[0] for d in cur.description]
    out, seen = [], set()
    for r in cur.fetchall():
        rec = dict(zip(names, r))
        if rec["source_file"] in seen:
            continue
        seen.add(rec["source_file"])
        out.append(rec)
    return out


def ts(text):
    if text is None:
        return None
    try:
        return dt.datetime.fromisoformat(text.strip())
    except ValueError:
        return None


def money(text):
    if text is None:
        return None
    try:
        v = Decimal(str(text).strip())
    except InvalidOperation:
        return None
    if not v.is_finite():
        return None
    return v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def run_time(rec) -> dt.datetime:
    d = rec["landed_at"].date() + dt.timedelta(days=1)
    return dt.datetime(d.year, d.month, d.day)


def by_run(recs):
    runs = defaultdict(list)
    for r in recs:
        runs[run_time(r)].append(r)
    return sorted(runs.items())


def _nl(v):
    """Sort key where None is lowest."""
    return (0, None) if v is None else (1, v)


def silver_customers(data_dir: str) -> dict:
    table: dict = {}
    for now, recs in by_run(rows(data_dir, "shop_customers")):
        best: dict = {}
        for r in recs:
            k = (_nl(ts(r["date_modified"])), r["landed_at"], r["source_file"])
            if r["customer_id"] not in best or k > best[r["customer_id"]][0]:
                best[r["customer_id"]] = (k, r)
        for cid, (_, r) in best.items():
            dm = ts(r["date_modified"])
            if cid not in table:
                table[cid] = dict(r=r, date_created=ts(r["date_created"]), date_modified=dm, updated=now)
            else:
                cur = table[cid]
                if dm is not None and cur["date_modified"] is not None and dm > cur["date_modified"]:
                    table[cid] = dict(r=r, date_created=cur["date_created"], date_modified=dm, updated=now)
    return table


def silver_orders_and_items(data_dir: str):
    orders: dict = {}
    items: dict = {}
    for now, recs in by_run(rows(data_dir, "shop_orders")):
        best: dict = {}
        for r in recs:
            k = (r["landed_at"], r["source_file"])
            if r["order_id"] not in best or k > best[r["order_id"]][0]:
                best[r["order_id"]] = (k, r)
        run_items = defaultdict(list)
        for oid, (_, r) in best.items():
            orders[oid] = dict(r=r, updated=now)
            for line in r["line_items"] or []:
                q = line["quantity"]
                p = money(line["price"])
                total = None if q is None or p is None else (q * p).quantize(Decimal("0.01"))
                run_items[f"{oid}-{line['product_id']}" if line["product_id"] is not None else oid + "-"].append(
                    (oid, r["customer_id"], ts(r["order_date"]), line["product_id"], line["name"], line["sku"], q, p, total, now)
                )
        for item_id, lst in run_items.items():
            items[item_id] = lst
    return orders, items


def silver_products(data_dir: str) -> list[dict]:
    versions: list[dict] = []
    open_by_id: dict = {}
    for now, recs in by_run(rows(data_dir, "shop_products")):
        best: dict = {}
        for r in recs:
            k = (_nl(ts(r["date_modified"])), r["landed_at"], r["source_file"])
            if r["product_id"] not in best or k > best[r["product_id"]][0]:
                best[r["product_id"]] = (k, r)
        for pid in sorted(best):
            r = best[pid][1]
            price, stock = money(r["price"]), r["stock_quantity"]
            new = dict(
                product_id=pid, price=price, stock_quantity=stock, name=r["name"],
                effective_date=ts(r["date_modified"]), end_date=None, is_current=True, updated=now, run=now,
                sale_price=money(r["sale_price"]),
                category_name=(r["categories"][0]["name"] if r["categories"] else None),
            )
            cur = open_by_id.get(pid)
            if cur is None:
                versions.append(new)
                open_by_id[pid] = new
            elif (cur["price"], cur["stock_quantity"]) != (price, stock):
                cur["end_date"] = now
                cur["updated"] = now
                cur["is_current"] = False
                versions.append(new)
                open_by_id[pid] = new
    return versions
