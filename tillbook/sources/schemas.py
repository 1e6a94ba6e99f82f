"""Declared schemas of the raw tables, as ordered maps from column name to Spark type."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

ORDERS: Schema = {
    "order_id": "string",
    "order_reference": "string",
    "outlet_id": "string",
    "outlet_name": "string",
    "outlet_code": "string",
    "customer_id": "string",
    "customer_phone_number": "string",
    "customer_first_name": "string",
    "customer_last_name": "string",
    "customer_email": "string",
    "channel": "string",
    "channel_detail": "string",
    "order_type": "string",
    "order_date": "timestamp_ntz",
    "closed_date": "timestamp_ntz",
    "status": "string",
    "payment_status": "string",
    "currency": "string",
    "subtotal": "double",
    "total_order_amount": "double",
    "total_tax_amount": "double",
    "total_additional_final_amount": "double",
    "total_discount_amount": "double",
    "total_promotion_amount": "double",
    "total_amount": "double",
    "total_shipping_amount": "double",
    "order_details": "string",
    "transactions": "string",
    "discounts": "string",
    "promotions": "string",
}
ORDER_JSON_ARRAY_COLUMNS = ("order_details", "transactions", "discounts", "promotions")

LINES: Schema = {
    "order_detail_id": "string",
    "order_id": "string",
    "parent_order_detail_id": "string",
    "product_modifier_id": "string",
    "modifier_product_sku": "string",
    "sku": "string",
    "product_id": "string",
    "product_name": "string",
    "product_generic_name": "string",
    "quantity": "double",
    "base_price": "double",
    "total_order_amount": "double",
    "subtotal": "double",
    "additional_charge": "double",
    "tax_amount": "double",
    "tax_percentage": "double",
    "discount_amount": "double",
    "discount_order_amount": "double",
    "discounts": "string",
    "promotions": "string",
}
LINE_JSON_ARRAY_COLUMNS = ("discounts", "promotions")

PRODUCT_MASTER: Schema = {
    "sic": "string",
    "sic_category_1": "string",
    "country": "string",
}

UPDATE_HEADER: Schema = {
    "update_id": "bigint",
    "updated_at": "timestamp_ntz",
    "is_deleted": "boolean",
}
ORDER_UPDATES: Schema = {**UPDATE_HEADER, **ORDERS}
LINE_UPDATES: Schema = {**UPDATE_HEADER, **LINES}

FEED: Schema = {
    "message_id": "bigint",
    "received_at": "timestamp_ntz",
    "payload": "string",
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string accepted by Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the schema's columns in order, filling missing ones with typed nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({f'`{name}`' if name in existing_columns else 'NULL'} AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
    )
