"""Expected rows of the six models, worked out row by row in plain Python.

The rules are those in the docstrings of the model jobs. Only small tables are read.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import defaultdict
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

_TS, _INT, _LONG, _REAL, _TEXT, _DAY = pa.timestamp("us"), pa.int32(), pa.int64(), pa.float64(), pa.string(), pa.date32()
_MONEY = pa.decimal128(38, 2)

SCHEMAS = {
    "obt": [("user_id", _TEXT), ("order_id", _TEXT), ("customer_state", _TEXT), *((f"{m}_ts", _TS) for m in ("purchase", "approved", "carrier", "delivered", "estimated")),
            *((c, _REAL) for c in ("approve_hours", "handling_days", "shipping_days", "total_fulfill_days", "delay_days")), ("delivery_status", _TEXT),
            ("items_cnt", _LONG), ("sellers_cnt", _LONG), ("items_value", _MONEY), ("freight_value", _MONEY), ("is_voucher_user", _INT), ("gmv", _MONEY),
            ("freight_ratio", _REAL), ("avg_item_price", _REAL), ("payment_method", _TEXT), ("review_score", _INT), ("has_review", _INT),
            ("purchase_month", _TEXT), ("purchase_dow", _INT)],
    "items": [("order_id", _TEXT), ("order_item_id", _INT), ("product_id", _TEXT), ("seller_id", _TEXT), ("price", _MONEY), ("category", _TEXT),
              ("review_score", _INT), ("has_review", _INT), ("delay_days", _REAL), ("is_late", _INT)],
    "first_order": [("user_id", _TEXT), ("first_order_id", _TEXT), ("first_purchase_ts", _TS)],
    "first_categories": [("user_id", _TEXT), ("category", _TEXT)],
    "metrics": [("user_id", _TEXT), ("first_order_date", _DAY), ("last_order_date", _DAY), ("frequency", _LONG), ("monetary", _MONEY), ("avg_delay_days", _REAL),
                ("severe_late_rate", _REAL), ("primary_state", _TEXT), ("eligible_repurchase_90d", _INT), ("repurchase_within_90d", _INT),
                ("monetary_90d", _MONEY), ("monetary_365d", _MONEY), ("monetary_long", _MONEY)],
}
SCHEMAS["rfm"] = [*SCHEMAS["metrics"], *((c, _INT) for c in ("recency_days", "r_score", "f_score", "m_score", "ltv90_score", "ltv365_score", "ltvlong_score"))]


def _read(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _by(rows: list[dict], key: str) -> dict:
    out = defaultdict(list)
    for row in rows:
        if row[key] is not None:
            out[row[key]].append(row)
    return out


def _time(text: str | None):
    return dt.datetime.fromisoformat(text) if text else None


def _span(start, end, unit: float):
    return None if start is None or end is None else (end - start).total_seconds() / unit


def _orders(folder: str) -> list[dict]:
    people, lines = _by(_read(folder, "shop_customers"), "customer_id"), _by(_read(folder, "order_lines"), "order_id")
    paid, reviews = _by(_read(folder, "order_payments"), "order_id"), _by(_read(folder, "order_reviews"), "order_id")
    out = []
    for order in _read(folder, "shop_orders"):
        if order["order_status"] != "delivered" or not order["order_delivered_customer_date"]:
            continue
        key = order["order_id"]
        bought, approved, carrier, arrived, promised = (_time(order[f"order_{c}"]) for c in (
            "purchase_timestamp", "approved_at", "delivered_carrier_date", "delivered_customer_date", "estimated_delivery_date"))
        delay = _span(promised, arrived, 86400)
        own, money = lines.get(key, []), [Decimal(p["payment_value"]) for p in paid.get(key, []) if p["payment_value"] is not None]
        kinds = {p["payment_type"] for p in paid.get(key, [])} - {None}
        scores = [int(r["review_score"]) for r in reviews.get(key, []) if r["review_score"] is not None]
        freight = sum((Decimal(x["freight_value"]) for x in own if x["freight_value"] is not None), Decimal(0))
        total = sum(money, Decimal(0))
        for person in people.get(order["customer_id"], [{"customer_unique_id": None, "customer_state": None}]):
            out.append(dict(zip([c for c, _ in SCHEMAS["obt"]], [
                person["customer_unique_id"], key, person["customer_state"], bought, approved, carrier, arrived, promised,
                _span(bought, approved, 3600), _span(approved, carrier, 86400), _span(carrier, arrived, 86400), _span(bought, arrived, 86400), delay,
                "Late_Severe" if delay is None or delay > 3 else "Late_Small" if delay > 0 else "OnTime",
                len(own), len({x["seller_id"] for x in own} - {None}), sum((Decimal(x["price"]) for x in own if x["price"] is not None), Decimal(0)), freight,
                int("voucher" in kinds), total, 0.0 if total <= 0 else float(freight) / float(total) if own else None,
                float(total) / len(own) if own and money else None, "+".join(sorted(kinds)) or "unknown",
                min(scores, default=None), int(bool(scores)), bought.strftime("%Y-%m"), bought.isoweekday()])))
    return out


def _quintiles(rows: list[dict], value: str, score: str) -> None:
    ranked = sorted(rows, key=lambda r: (r[value], r["user_id"] is None, r["user_id"] or ""))
    size, longer = divmod(len(ranked), 5)
    ends = [size * i + min(i, longer) for i in range(1, 6)]
    for place, row in enumerate(ranked):
        row[score] = 1 + sum(place >= end for end in ends)


def _buyers(orders: list[dict]) -> list[dict]:
    groups = defaultdict(list)
    for row in orders:
        groups[row["user_id"]].append(row)
    end, out = max((r["purchase_ts"].date() for r in orders), default=None), []
    for user, own in groups.items():
        days = [r["purchase_ts"].date() for r in own]
        first, delays = min(days), [r["delay_days"] for r in own if r["delay_days"] is not None]
        states = sorted((r["purchase_ts"], r["order_id"], r["customer_state"]) for r in own if r["customer_state"] and user)
        age = [(d - first).days for d in days]
        eligible = (end - first).days >= 90
        spent = {limit: sum((r["gmv"] for r, a in zip(own, age) if a <= limit), Decimal(0)) if user else Decimal(0) for limit in (90, 365)}
        total = sum(r["gmv"] for r in own)
        out.append({"user_id": user, "first_order_date": first, "last_order_date": max(days), "frequency": len(own), "monetary": total,
                    "avg_delay_days": sum(delays) / len(delays) if delays else None, "severe_late_rate": sum(r["delivery_status"] == "Late_Severe" for r in own) / len(own),
                    "primary_state": states[-1][2] if states else None, "eligible_repurchase_90d": int(eligible),
                    "repurchase_within_90d": int(bool(user) and any(0 < a <= 90 for a in age)) if eligible else None,
                    "monetary_90d": spent[90], "monetary_365d": spent[365], "monetary_long": total})
    latest = max((r["last_order_date"] for r in out), default=None)
    for row in out:
        row["recency_days"] = (latest - row["last_order_date"]).days + 1
        row["r_score"] = 5 - sum(row["recency_days"] > limit for limit in (30, 90, 180, 365))
        row["f_score"] = min(row["frequency"], 5)
    for value, score in (("monetary", "m_score"), ("monetary_90d", "ltv90_score"), ("monetary_365d", "ltv365_score"), ("monetary_long", "ltvlong_score")):
        _quintiles(out, value, score)
    return out


def model_rows(folder: str) -> dict[str, list[dict]]:
    """All six models of the raw tables in `folder`."""
    orders = _orders(folder)
    by_order, labels = _by(orders, "order_id"), {p["product_id"]: p["product_category_name"] for p in _read(folder, "products")}
    english = {c["product_category_name"]: c["product_category_name_english"] for c in _read(folder, "category_names")}
    items = [{"order_id": x["order_id"], "order_item_id": x["order_item_id"] and int(x["order_item_id"]), "product_id": x["product_id"], "seller_id": x["seller_id"],
              "price": x["price"] and Decimal(x["price"]), "category": english.get(labels.get(x["product_id"])),
              **{c: o[c] for c in ("review_score", "has_review", "delay_days")}, "is_late": int((o["delay_days"] or 0) > 0)}
             for x in _read(folder, "order_lines") for o in by_order.get(x["order_id"], [])]
    first = {}
    for o in sorted(orders, key=lambda o: (o["purchase_ts"], o["order_id"])):
        first.setdefault(o["user_id"], o)
    lines = _by(items, "order_id")
    pairs = {(user, i["category"] or "unknown") for user, o in first.items() for i in lines.get(o["order_id"], [])}
    buyers = _buyers(orders)
    return {"obt": orders, "items": items, "metrics": buyers, "rfm": buyers,
            "first_order": [{"user_id": u, "first_order_id": o["order_id"], "first_purchase_ts": o["purchase_ts"]} for u, o in first.items()],
            "first_categories": [{"user_id": u, "category": c} for u, c in pairs]}


def add_models(con, folder: str) -> None:
    """Views named after the models on a DuckDB connection."""
    target = tempfile.mkdtemp(prefix="expected-models-")
    for name, rows in model_rows(folder).items():
        schema = pa.schema(SCHEMAS[name])
        columns = [pa.array([r[c] for r in rows], t) for c, t in SCHEMAS[name]]
        pq.write_table(pa.Table.from_arrays(columns, schema=schema), os.path.join(target, f"{name}.parquet"))
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(target, name)}.parquet')")


def first_order_report(models: dict[str, list[dict]]) -> dict[str, int]:
    """Counts of the first-order report for models that follow their definitions: nothing can differ from them."""
    first, pairs = models["first_order"], models["first_categories"]
    users, with_categories = {r["user_id"] for r in first} - {None}, {r["user_id"] for r in pairs} - {None}
    found = dict.fromkeys(("first_order_duplicate_users", "first_order_categories_duplicate_pairs", "first_order_missing_in_obt", "first_order_not_min_purchase_ts",
                           "first_order_tie_break_mismatch"), 0)
    # A repeated buyer record gives an order several rows, and those of other buyers differ from the first order.
    same_order = [(r, o) for orders in [_by(models["obt"], "order_id")] for r in first for o in orders[r["first_order_id"]]]
    differ = sum(None not in (r["user_id"], o["user_id"]) and r["user_id"] != o["user_id"] or r["first_purchase_ts"] != o["purchase_ts"] for r, o in same_order)
    return found | {"first_order_fk_mismatch": differ, "obt_users": len({o["user_id"] for o in models["obt"]} - {None}), "first_order_rows": len(first), "first_order_users": len(users),
                    "first_order_null_required": sum(None in r.values() for r in first), "first_order_categories_null_required": sum(None in r.values() for r in pairs),
                    "first_order_categories_orphan_users": sum(r["user_id"] not in users for r in pairs),
                    "users_missing_first_order_categories": sum(r["user_id"] not in with_categories for r in first)}


def order_report(folder: str, orders: list[dict]) -> dict[str, int | Decimal]:
    """The report on the order wide table, for a table that follows its definition: no score, flag or status can be at odds with another."""
    ids = {o["order_id"] for o in orders}
    found = dict.fromkeys(("invalid_has_review", "has_review_mismatch", "ontime_but_positive_delay", "late_but_non_positive_delay"), 0)
    return found | {"obt_rows": len(orders), "obt_gmv": sum((o["gmv"] for o in orders), Decimal(0)), "duplicate_orders": len(orders) - len(ids),
                    "raw_rows": sum(o["order_status"] == "delivered" and bool(o["order_delivered_customer_date"]) for o in _read(folder, "shop_orders")),
                    "raw_gmv": sum((Decimal(p["payment_value"]) for p in _read(folder, "order_payments") if p["order_id"] in ids), Decimal(0)),
                    "null_users": sum(o["user_id"] is None for o in orders), "null_delays": sum(o["delay_days"] is None for o in orders),
                    "invalid_review_score_domain": sum(o["review_score"] not in (None, 1, 2, 3, 4, 5) for o in orders)}
