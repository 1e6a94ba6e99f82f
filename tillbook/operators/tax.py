"""Monthly tax report, covering tax included in prices, discounts and bags that the facts omit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, try_divide, when

from tillbook.functions import order_rules, periods
from tillbook.functions.money import coalesce_zero, sum_or_zero
from tillbook.operators import items
from tillbook.support.joins import attach, union_by_name


def screen_orders(orders: DataFrame) -> DataFrame:
    """Return one row per order id with its exclusion ``reason``: 'repeated', 'undated' or null."""
    reason = when(count("*") > 1, "repeated").when(
        F.max("order_date").isNull(), "undated"
    )
    return orders.groupBy("order_id").agg(
        reason.alias("reason"),
        F.max("outlet_id").alias("outlet_id"),
        F.max(periods.month_label(periods.order_day())).alias("localMonth"),
        F.max(order_rules.is_cancelled_or_refunded()).alias("is_cancelled"),
        F.max(coalesce_zero("total_tax_amount") == 0).alias("prices_include_tax"),
    )


def compute_monthly_tax(
    lines: DataFrame, orders: DataFrame, screened_orders: DataFrame
) -> DataFrame:
    """Sum sales and tax per outlet, month and rate for completed orders that pass screening."""
    priced_lines = items.build_priced_lines(lines, orders, items.MONEY_INPUTS)
    products, bags = items.build_products_and_bags(priced_lines)
    sales_amount = col("total_order_amount") - col("disc_promo_amount_total")
    included_tax = sales_amount - try_divide(
        sales_amount, 1 + col("tax_percentage") / 100
    )
    sold_items = union_by_name(products.withColumn("contained_tax", included_tax), bags)

    measures = {
        "sales": sales_amount,
        "added_tax": col("tax_amount"),
        "included_tax": when(col("prices_include_tax"), col("contained_tax")),
        "discount_tax": col("tax_disc_promo"),
        "bag_tax": col("tax_amount_include"),
    }
    reportable_orders = screened_orders.filter("reason IS NULL AND NOT is_cancelled")
    return (
        attach(
            sold_items,
            reportable_orders,
            "order_id",
            how="inner",
            hot=priced_lines.census.hot_items,
        )
        .groupBy("outlet_id", "localMonth", items.tax_code())
        .agg(
            count_distinct("order_id").alias("order_count"),
            *(sum_or_zero(amount).alias(name) for name, amount in measures.items()),
        )
    )
