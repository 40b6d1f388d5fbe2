"""Small raw tables built inside tests (all values made up for the tests)."""

from __future__ import annotations

from marketlens.sources.raw import RAW_COLUMNS, RawTables

COLUMNS = RAW_COLUMNS


def frame(spark, table: str, rows: list[dict]):
    cols = COLUMNS[table]
    schema = ", ".join(f"`{c}` string" for c in cols)
    data = [tuple(None if r.get(c) is None else str(r.get(c)) for c in cols) for r in rows]
    return spark.createDataFrame(data, schema)


def raw(spark, **tables) -> RawTables:
    frames = {t: frame(spark, t, tables.get(t, [])) for t in COLUMNS}
    return RawTables.from_frames(spark, **frames)


def order(order_id, customer_id, purchase, delivered="2022-01-10 10:00:00", estimated="2022-01-15 00:00:00",
          status="delivered", approved=None, carrier=None):
    return {"order_id": order_id, "customer_id": customer_id, "order_status": status,
            "order_purchase_timestamp": purchase, "order_approved_at": approved,
            "order_delivered_carrier_date": carrier, "order_delivered_customer_date": delivered,
            "order_estimated_delivery_date": estimated}


def customer(customer_id, user, state="SP"):
    return {"customer_id": customer_id, "customer_unique_id": user, "customer_zip_code_prefix": "01000",
            "customer_city": "city", "customer_state": state}


def payment(order_id, value, kind="credit_card", seq=1):
    return {"order_id": order_id, "payment_sequential": seq, "payment_type": kind,
            "payment_installments": 1, "payment_value": value}


def line(order_id, item, price, seller="s1", product="p1", freight="1.00", limit="2022-01-05 00:00:00"):
    return {"order_id": order_id, "order_item_id": item, "product_id": product, "seller_id": seller,
            "shipping_limit_date": limit, "price": price, "freight_value": freight}


def review(order_id, score, review_id="r1", created="2022-01-11 00:00:00"):
    return {"review_id": review_id, "order_id": order_id, "review_score": score,
            "review_creation_date": created, "review_answer_timestamp": created}
