"""Generate small random tables that combine data quality issues rarely seen in real data.

All values, including the malformed JSON and the contact details, are synthetic.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random

from tests.rows import make_message, update

ORDER_IDS = [f"o{i}" for i in range(70)]
LINE_IDS = [f"l{i}" for i in range(330)]

SKUS = [
    "COF0001-ICED-R",
    "COF0001-hot-s",
    "TEA0002-L",
    "FOD0003",
    "BND0004",
    "ADD",
    None,
]
NAMES = [
    "Latte",
    "ICED/Less Ice",
    "oat milk ",
    "Extra Shot,Vanilla Syrup",
    "Juice\nLarge",
    "Less Sweet",
    "NO SUGAR Boba",
    "Éclair",
    "Buy 1 Tea\nGet 1",
    "Solo Meal + Cheese Foam",
    "",
    None,
]
LABELS = [
    "Club",
    "club",
    "GoFood Promotion",
    "WASTAGE",
    "Barista Meal",
    "Soirée",
    None,
    {"a": 1},
]
AMOUNTS = [
    500,
    1250.5,
    500,
    -20,
    0,
    "1500.00",
    "n/a",
    "5d",
    "1,500",
    "",
    None,
    {"value": 5},
]
# Timestamps around a year boundary, a month boundary and a daylight saving time gap.
TIMES = [
    datetime(2025, 12, 28, 23, 59, 59),
    datetime(2025, 12, 29),
    datetime(2026, 1, 5, 9, 30),
    datetime(2026, 2, 28, 23, 59, 59),
    datetime(2026, 3, 1),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 3, 29, 18),
    None,
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    orders = [_random_order(rng, order_id) for order_id in ORDER_IDS[:62]]
    orders += [_random_order(rng, rng.choice(ORDER_IDS[:62])) for _ in range(6)]
    lines: list[dict] = []
    for line_id in [*LINE_IDS[:300], *rng.sample(LINE_IDS[:300], 15)]:
        lines.append(_random_line(rng, line_id, lines))
    order_updates = [_random_order(rng, rng.choice(ORDER_IDS[50:])) for _ in range(45)]
    line_updates = [
        _random_line(rng, rng.choice(LINE_IDS[280:]), lines) for _ in range(25)
    ]
    product_categories = [
        ("COF0001", "Coffee"),
        ("COF0001", "Brew"),
        ("TEA0002", None),
        (None, "Lost"),
    ]
    tables = {
        "pos_orders": orders,
        "pos_order_details": lines,
        "product_master": [
            {"sic": sic, "sic_category_1": category, "country": country}
            for sic, category in product_categories
            for country in ("ID", "id", None)
        ],
        "pos_order_updates": _random_update_log(rng, order_updates, "order_id"),
        "pos_detail_updates": _random_update_log(
            rng, line_updates, "order_id", "order_detail_id"
        ),
        "pos_order_feed": [
            _random_message(rng, message_id) for message_id in range(40)
        ],
    }
    for rows in tables.values():
        rows += rng.sample(rows, len(rows) // 12)
        rng.shuffle(rows)
    return tables


def _random_order(rng: Random, order_id: str) -> dict:
    order_date = rng.choice(TIMES)
    service_time = timedelta(seconds=rng.randrange(-60, 900))
    amount_types = (
        "order",
        "tax",
        "additional_final",
        "discount",
        "promotion",
        "shipping",
    )
    return {
        "order_id": order_id,
        "order_reference": f"#{order_id}",
        "outlet_id": rng.choice(["north", "north", "south", None]),
        "outlet_name": rng.choice(["North", None]),
        "outlet_code": rng.choice(["K1", None]),
        "customer_id": rng.choice([*(f"c{i}" for i in range(25)), None]),
        "customer_phone_number": rng.choice([f"+62 {rng.randrange(40)}", "000", None]),
        "customer_first_name": rng.choice(["Ann", None]),
        "customer_last_name": rng.choice([" Lee", "", None]),
        "customer_email": rng.choice([f" P{rng.randrange(40)}@Example.com", "-", None]),
        "channel": rng.choice(["food_delivery", "food_delivery", "store", None]),
        "channel_detail": rng.choice(
            ["gofood", "gofood", "GoFood", "grab", "pos", None]
        ),
        "order_type": rng.choice(["Dine In", "Food DELIVERY", "ShopeeFood", None]),
        "order_date": order_date,
        "closed_date": order_date
        and rng.choice([order_date + service_time, order_date + service_time, None]),
        "status": rng.choice([*["completed"] * 5, "cancelled", "Cancelled", None]),
        "payment_status": rng.choice([*["paid"] * 5, "Refunded", None]),
        "currency": rng.choice([*["IDR"] * 5, "idr", None]),
        "subtotal": _random_amount(rng),
        "total_amount": _random_amount(rng),
        **{
            f"total_{amount_type}_amount": _random_amount(rng)
            for amount_type in amount_types
        },
        "order_details": _random_json_list(
            rng,
            order_detail_id=[*LINE_IDS, None],
            product_type=["Food", "Seafood", ["Food"]],
        ),
        "transactions": _random_json_list(
            rng, transaction_id=["t1", "t2"], payment_type_name=LABELS, amount=AMOUNTS
        ),
        **_random_reductions(rng),
    }


def _random_line(rng: Random, line_id: str, parent_candidates: list[dict]) -> dict:
    amount_columns = (
        "base_price",
        "total_order_amount",
        "subtotal",
        "additional_charge",
        "tax_amount",
    )
    line = {
        "order_detail_id": line_id,
        "order_id": rng.choice(ORDER_IDS[3:]),
        "modifier_product_sku": rng.choice(SKUS),
        "sku": rng.choice(SKUS),
        "product_id": rng.choice(["p1", "p2", None]),
        "product_name": rng.choice(NAMES),
        "product_generic_name": rng.choice(["Drink", None]),
        "quantity": rng.choice([1.0, 1.0, 3.0, -1.0, 0.0, None]),
        "tax_percentage": rng.choice([11.0, 12.5, 0.0, -100.0, None]),
        **{
            name: _random_amount(rng)
            for name in (*amount_columns, "discount_amount", "discount_order_amount")
        },
        **_random_reductions(rng),
    }
    if parent_candidates and rng.random() < 0.55:
        parent = rng.choice(parent_candidates)
        line["product_modifier_id"] = rng.choice([*["option"] * 5, "", None])
        line["parent_order_detail_id"] = rng.choice(
            [*[parent["order_detail_id"]] * 12, rng.choice(LINE_IDS), line_id, None]
        )
        line |= {
            name: parent[name] for name in ("order_id", "sku") if rng.random() < 0.8
        }
    return line


def _random_reductions(rng: Random) -> dict:
    discount = {"discount_name": LABELS, "discount_amount": AMOUNTS}
    promotion_types = ["auto", None]
    promotion = {
        "promotion_name": LABELS,
        "promotion_amount": AMOUNTS,
        "promotion_type": promotion_types,
    }
    mixed = discount | promotion
    return {
        "discounts": _random_json_list(rng, **rng.choice([discount, discount, mixed])),
        "promotions": _random_json_list(
            rng, **rng.choice([promotion, promotion, mixed])
        ),
    }


def _random_json_list(rng: Random, **choices: list) -> str | None:
    def random_entry() -> object:
        fields = {name: rng.choice(values) for name, values in choices.items()}
        return rng.choice([*[fields] * 9, None, 7, "text"])

    valid_json = json.dumps([random_entry() for _ in range(rng.randrange(6))])
    return rng.choice(
        [
            *[valid_json] * 8,
            "[]",
            valid_json[:-2],
            f"{valid_json}]",
            json.dumps(random_entry()),
            "",
            None,
        ]
    )


def _random_amount(rng: Random) -> float | None:
    return rng.choice(
        [0.0, 0.0, 1000.0, -1000.0, 2750.0, 312.25, 18000.0, 18000.0, None]
    )


def _random_update_log(rng: Random, rows: list[dict], *key_columns: str) -> list[dict]:
    updates = []
    for update_id, row in enumerate(rows):
        deleted = rng.random() < 0.2
        record = {name: row[name] for name in key_columns} if deleted else row
        updates.append(
            update(update_id, record, minute=rng.randrange(4), deleted=deleted)
        )
    return updates


def _random_message(rng: Random, message_id: int) -> dict:
    reductions = {
        "discounts": [{"discount_name": "Wastage", "discount_amount": 5}],
        "promotions": [],
    }
    payload = _random_order(rng, rng.choice([*ORDER_IDS[:12], ""])) | reductions
    payload |= {"order_details": [{"product_type": "Food"}, 3], "transactions": []}
    payload["total_amount"] = rng.choice([*AMOUNTS[:7], None])
    payload["lines"] = [
        _random_line(rng, rng.choice(["a", "b", "", None]), [])
        | reductions
        | {"quantity": quantity}
        for quantity in rng.sample(AMOUNTS, rng.randrange(4))
    ]
    message = make_message(message_id, payload)
    valid_json = message["payload"]
    return message | {
        "payload": rng.choice(
            [*[valid_json] * 12, valid_json[:50], f"[{valid_json}]", None]
        )
    }
