"""Order-level sales reports.

All window functions here run after aggregation, so their input size depends on the number of
dates, outlets and payment types rather than on order volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    first,
    grouping,
    inline,
    lit,
    months_between,
    size,
    struct,
    transform,
    trunc,
    try_divide,
    unix_date,
    when,
)

from tillbook.functions import json_lists, order_rules, periods
from tillbook.functions.money import sum_or_zero
from tillbook.support.joins import attach
from tillbook.support.skew import find_hot_keys

TRAILING_DAYS = 7


def daily_outlet_sales(order_fact: DataFrame) -> DataFrame:
    """Count distinct completed and cancelled orders and sum completed sales per outlet and day.

    ``total_7d`` is a rolling total over the current day and the six preceding calendar days.
    """
    group_keys = ("storeId", "localDate")
    measures = ("subTotal", "discount", "tax", "total", "items_qty")
    is_completed = order_rules.is_completed()
    # Pre-aggregate by order so that both distinct counts become plain counts.
    per_order = (
        order_fact.filter(col("localDate").isNotNull())
        .groupBy(*group_keys, "refId", "paymentStatus")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    per_day = per_order.groupBy(*group_keys).agg(
        count_if(is_completed).alias("order_count"),
        count_if(~is_completed).alias("cancelled_count"),
        *(sum_or_zero(when(is_completed, col(name))).alias(name) for name in measures),
    )
    date_window = Window.partitionBy("storeId").orderBy(unix_date("localDate"))
    return per_day.withColumns(
        {
            "average_ticket": try_divide("total", "order_count"),
            "total_7d": F.sum("total").over(
                date_window.rangeBetween(1 - TRAILING_DAYS, 0)
            ),
        }
    )


def monthly_sales_rollup(order_fact: DataFrame) -> DataFrame:
    """Roll up completed sales to the 'store', 'type', 'month' and 'all' levels, with exact counts.

    ``level`` distinguishes subtotals from groups whose month or outlet is null in the data.
    """
    level = (
        when(grouping("localMonth") == 1, "all")
        .when(grouping("orderType") == 1, "month")
        .when(grouping("storeId") == 1, "type")
        .otherwise("store")
    )
    rolled_up = (
        order_fact.filter(order_rules.is_completed())
        .rollup("localMonth", "orderType", "storeId")
        .agg(
            count_distinct("refId").alias("order_count"),
            count_distinct("customerRefId").alias("customer_count"),
            sum_or_zero("discount").alias("discount"),
            sum_or_zero("total").alias("total"),
            level.alias("level"),
        )
    )
    return rolled_up.select("level", *rolled_up.columns[:-1])


def weekly_channel_growth(orders: DataFrame) -> DataFrame:
    """Aggregate sales per ISO week and platform; orders without a platform count as 'offline'.

    ``share`` is the platform's fraction of the week's sales. ``growth_factor`` is the ratio to the
    previous calendar week, or null if the platform had no sales that week.
    """
    weekly = (
        orders.filter(order_rules.is_dated_sale())
        .groupBy(
            coalesce(order_rules.platform(), lit("offline")).alias("platform"),
            periods.week_start(periods.order_day()).alias("monday"),
        )
        .agg(_order_count(), sum_or_zero("total_amount").alias("nett_sales"))
    )
    week_window = Window.partitionBy("monday")
    previous_week_window = (
        Window.partitionBy("platform").orderBy(unix_date("monday")).rangeBetween(-7, -7)
    )
    return weekly.select(
        "platform",
        periods.week_label(col("monday")).alias("localWeek"),
        "order_count",
        "nett_sales",
        try_divide("nett_sales", F.sum("nett_sales").over(week_window)).alias("share"),
        try_divide("nett_sales", F.sum("nett_sales").over(previous_week_window)).alias(
            "growth_factor"
        ),
    )


def payment_mix(orders: DataFrame) -> DataFrame:
    """Sum payments per outlet, month and type, with their ``share`` of the outlet's monthly total.

    ``split_count`` counts the payments that belong to an order with multiple payments.
    """

    def flag_splits(payments: Column) -> Column:
        return transform(
            payments, lambda payment: payment.withField("split", size(payments) > 1)
        )

    payments = json_lists.entries("transactions", "payment_type_name", "amount")
    exploded_payments = inline(json_lists.with_parsed(payments, flag_splits))
    by_type = (
        orders.filter(order_rules.is_dated_sale())
        .select("order_id", "outlet_id", _month(), exploded_payments)
        .groupBy("outlet_id", "localMonth", "payment_type_name")
        .agg(
            count("*").alias("payment_count"),
            _order_count(),
            count_if("split").alias("split_count"),
            sum_or_zero("amount").alias("amount"),
        )
    )
    month_total = F.sum("amount").over(Window.partitionBy("outlet_id", "localMonth"))
    return by_type.withColumn("share", try_divide("amount", month_total))


def promo_performance(orders: DataFrame) -> DataFrame:
    """Aggregate discount and promotion usage and ``cost`` per month, kind and name.

    Entries with a null name are excluded. ``gross_sales`` counts each order row once, even if it
    lists the same name several times.
    """
    promo_uses = inline(concat(_promo_uses("discount"), _promo_uses("promotion")))
    return (
        orders.filter(order_rules.is_dated_sale())
        .select("order_id", "customer_id", "total_order_amount", _month(), promo_uses)
        .dropna(subset="name")
        .groupBy("localMonth", "kind", "name")
        .agg(
            count("*").alias("use_count"),
            _order_count(),
            count_distinct("customer_id").alias("customer_count"),
            sum_or_zero("amount").alias("cost"),
            _sum_gross_if(col("first_use")).alias("gross_sales"),
        )
        .withColumn("cost_ratio", try_divide("cost", "gross_sales"))
    )


def wastage_and_staff_meals(orders: DataFrame) -> DataFrame:
    """Return the count, gross value and share of gross of write-offs per outlet and month."""
    is_wastage = col("write_off") == order_rules.WASTAGE
    is_staff_meal = col("write_off") == order_rules.STAFF_MEAL
    write_off_amount = col("wastage_amount") + col("meal_amount")
    return (
        orders.filter(order_rules.is_dated_sale())
        .withColumn("write_off", order_rules.write_off())
        .groupBy("outlet_id", _month())
        .agg(
            count_if(is_wastage).alias("wastage_count"),
            count_if(is_staff_meal).alias("meal_count"),
            sum_or_zero("total_order_amount").alias("gross_amount"),
            _sum_gross_if(is_wastage).alias("wastage_amount"),
            _sum_gross_if(is_staff_meal).alias("meal_amount"),
        )
        .withColumn("written_off_share", try_divide(write_off_amount, "gross_amount"))
    )


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Aggregate customer activity by cohort (month of first order) and ``months_since``.

    ``retention`` is the share of the cohort that ordered in that month.
    """
    customer_orders = (
        orders.filter(order_rules.is_dated_sale())
        .filter(col("customer_id").isNotNull())
        .withColumn("month", trunc(periods.order_day(), "month"))
    )
    cohorts = customer_orders.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    activity = (
        attach(
            customer_orders,
            cohorts,
            "customer_id",
            hot=find_hot_keys(customer_orders, "customer_id"),
        )
        .groupBy("cohort", "month")
        .agg(
            count_distinct("customer_id").alias("active_customers"),
            _order_count(),
            sum_or_zero("total_amount").alias("nett_sales"),
        )
    )
    cohort_size = first("active_customers").over(
        Window.partitionBy("cohort").orderBy("month")
    )
    return activity.select(
        periods.month_label(col("cohort")).alias("cohort_month"),
        months_between("month", "cohort").cast("int").alias("months_since"),
        "active_customers",
        "order_count",
        "nett_sales",
        (col("active_customers") / cohort_size).alias("retention"),
    )


def _promo_uses(kind: str) -> Column:
    """Return an order's discounts or promotions, flagging the first occurrence of each name."""

    def flag_first_uses(entries: Column) -> Column:
        names = entries[f"{kind}_name"]

        def to_usage_struct(entry: Column, index: Column) -> Column:
            name = entry[f"{kind}_name"]
            return struct(
                lit(kind).alias("kind"),
                name.alias("name"),
                entry[f"{kind}_amount"].alias("amount"),
                (array_position(names, name) == index + 1).alias("first_use"),
            )

        return transform(entries, to_usage_struct)

    entries = json_lists.entries(f"{kind}s", f"{kind}_name", f"{kind}_amount")
    return json_lists.with_parsed(entries, flag_first_uses)


def _month() -> Column:
    return periods.month_label(periods.order_day()).alias("localMonth")


def _order_count() -> Column:
    return count_distinct("order_id").alias("order_count")


def _sum_gross_if(condition: Column) -> Column:
    return sum_or_zero(when(condition, col("total_order_amount")))
