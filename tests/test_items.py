"""Line and item rules, on hand-made orders with hand-computed results."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, sorted_tuples
from tests.rows import (
    make_bundle_line,
    discounts,
    create_df,
    create_lines_df,
    make_modifier_line,
    order,
    create_orders_df,
    make_product_line,
    promotions,
)
from tillbook.functions import variants
from tillbook.operators import items
from tillbook.operators.bundles import bundle_promotions
from tillbook.operators.item_fact import item_fact, item_sales
from tillbook.operators.lines import (
    line_promo_amounts,
    explode_promo_ranks,
    build_ranked_promo_lists,
)
from tillbook.operators.order_fact import order_fact
from tillbook.operators.promotions import build_order_promotions
from tillbook.operators.proration import line_proration
from tillbook.operators.reconciliation import DIFFERENCE_COLUMNS, reconcile
from tillbook.sources import schemas
from tillbook.sources.fact_schemas import ITEM_FACT
from tillbook.sources.raw import RawTables


def test_charges_follow_the_lines_weights(spark):
    lines = create_lines_df(
        spark,
        make_product_line("a1", "a", additional_charge=1),
        make_product_line("a2", "a", additional_charge=3),
        make_product_line("a3", "a", additional_charge=None),
        make_product_line("b1", "b", additional_charge=0),
        make_product_line("c1", "missing", additional_charge=5),
    )
    orders = create_orders_df(
        spark, *(order(name, total_additional_final_amount=100) for name in "ab")
    )
    assert sorted_tuples(
        line_proration(lines, orders), "order_detail_id", "additional_charge"
    ) == [
        ("a1", 25),
        ("a2", 75),
        ("a3", 0),
        ("b1", 0),
        ("c1", 0),
    ]


def test_weights_that_cancel_count_as_zero_despite_rounding(spark):
    weights = [0.1, 0.2, -0.3]
    lines = create_lines_df(
        spark, *(make_product_line(str(tax), "a", tax_amount=tax) for tax in weights)
    )
    prorated = line_proration(
        lines, create_orders_df(spark, order("a", total_tax_amount=50))
    )
    assert sorted_tuples(prorated, "tax_amount") == [(0,)] * 3


def test_each_row_of_a_repeated_order_repeats_its_lines(spark):
    lines = create_lines_df(
        spark,
        make_product_line("p", "a", 100, tax_amount=3),
        make_modifier_line("m", "a", "p", 10, tax_amount=1),
    )
    orders = create_orders_df(
        spark, order("a", total_tax_amount=8), order("a", total_tax_amount=16)
    )
    assert sorted_tuples(
        line_proration(lines, orders), "order_detail_id", "tax_amount"
    ) == [
        ("m", 1),
        ("m", 2),
        ("p", 3),
        ("p", 6),
    ]
    assert sorted_tuples(
        items.build_plain_items(lines, orders), "total_order_amount", "tax_amount"
    ) == [
        (120, 6),
        (120, 9),
    ]


def test_a_products_third_slot_leaves_out_the_discount(spark):
    lists = {
        "discounts": discounts(("a", 10), ("b", 20), ("c", 30), ("d", 40)),
        "promotions": promotions(("x", 1), ("y", "n/a"), ("z", 3)),
    }
    lines = create_lines_df(
        spark,
        make_product_line("p", "a", **lists),
        make_modifier_line("m", "a", "p", **lists),
    )
    assert sorted_tuples(line_promo_amounts(lines)) == [
        ("a", "m", 11, 20, 33, 104),
        ("a", "p", 11, 20, 3, 104),
    ]


def test_ranked_reductions_are_positive_and_ties_keep_list_order(spark):
    lists = {
        "discounts": discounts(("z", 5), ("free", 0), ("back", -1)),
        "promotions": promotions(("a", 5), (None, 9)),
    }
    ranks = explode_promo_ranks(
        build_ranked_promo_lists(
            create_lines_df(spark, make_product_line("p", "a", **lists))
        )
    )
    assert sorted_tuples(ranks, "promo_rank", "promo_name") == [
        (1, None),
        (2, "z"),
        (3, "a"),
    ]


def test_only_modifiers_with_the_products_sku_are_folded_in(spark):
    lines = create_lines_df(
        spark,
        make_product_line("p", "a", 100),
        make_modifier_line("m1", "a", "p", 8, product_name="oat milk"),
        make_modifier_line("m2", "a", "p", 4, product_name="Large"),
        make_modifier_line("m3", "a", "p", 2, product_name="Large"),
        make_modifier_line("other sku", "a", "p", 1000, sku="TEA0002"),
        make_modifier_line("other order", "b", "p", 1000),
        make_modifier_line("nested", "a", "m1", 1000),
        make_product_line("q", "a", 50, sku=None),
        make_modifier_line("no sku", "a", "q", 1000, sku=None),
    )
    folded = items.build_plain_items(lines, create_orders_df(spark, order("a")))
    assert sorted_tuples(folded, "mod_product_name", "total_order_amount") == [
        (None, 50),
        ("Large,oat milk", 114),
    ]


def test_a_bundles_money_is_shared_by_quantity(spark):
    lines = create_lines_df(
        spark,
        make_bundle_line("full", "a", 400),
        make_modifier_line(
            "c1", "a", "full", 5, product_name="Tea", modifier_product_sku="TEA0002"
        ),
        make_modifier_line(
            "c2", "elsewhere", "full", 0, product_name="Toast", quantity=3
        ),
        make_bundle_line("empty", "b", 400),
        make_bundle_line("zero", "c", 400),
        make_modifier_line("c3", "c", "zero", 7, product_name="Air", quantity=0),
    )
    expanded = items.build_bundle_items(lines, create_orders_df(spark))
    assert sorted_tuples(
        expanded, "order_id", "product_name", "sku", "total_order_amount"
    ) == [
        ("a", "Tea", "TEA0002", 105),
        ("a", "Toast", "BND0001", 300),
        ("b", "Duo", "BND0001", 0),
        ("c", "Air", "BND0001", 7),
    ]


def test_a_bundle_names_the_generic_promotion_and_merges_equal_ones(spark):
    listed = promotions(
        ("GoFood Promotion", 1, "auto"),
        ("Club", "n/a"),
        ("Duo", 2, "auto"),
        ("Duo", 4, "code"),
    )
    merged = bundle_promotions(
        create_lines_df(spark, make_bundle_line("b", "a", promotions=listed))
    )
    assert sorted_tuples(merged.drop("order_id", "order_detail_id")) == [
        (1, "Duo", "auto", 3),
        (2, "Club", None, None),
        (3, "Duo", "code", 4),
    ]


def test_item_names_replace_order_names_on_gofood_only(spark):
    listed = discounts(("A", 1), ("B", 2), ("C", 3))
    orders = create_orders_df(
        spark,
        order("counter", discounts=listed),
        order(
            "gofood", discounts=listed, channel="food_delivery", channel_detail="gofood"
        ),
    )
    generic = promotions(("Lunch", 1), ("GoFood Promotion", 1))
    lines = create_lines_df(
        spark,
        make_bundle_line("1", "counter", promotions=generic),
        make_bundle_line("2", "gofood", promotions=generic),
    )
    named = build_order_promotions(lines, orders)
    assert sorted_tuples(
        named, "order_id", "promoName1", "promoName2", "promoName3", "promoValue3"
    ) == [
        ("counter", "A", "B", "B", 3),
        ("gofood", "Duo", "Lunch", "B", 3),
    ]


def test_variants_take_the_strongest_mark_then_the_earliest_phrase(spark):
    cases = {
        ("COF0001-HOT-S", "ICED/Less Ice,Large"): {
            "Availablein": "Iced",
            "Ice": "Ice",
            "Size": "Small",
        },
        ("COF0001-hot-x", "Juice"): {"Availablein": "Hot", "Ice": "Ice"},
        (None, "Extra Shot"): {"Availablein": "Hot", "ExtraShot": "Extra Shot"},
        ("A", "no sugar,Extra Sweet"): {"SugarLevel": "More Sugar"},
        ("B", "SOY MILK,oat milk,\n" + "x" * 5000 + "caramel sauce"): {
            "MilkType": "Soy Milk",
            "Topping": "Caramel Sauce",
            "Flavour": "Caramel",
        },
        ("C", "oat  milk,brown sugar"): {},
        ("D", None): {},
    }
    sold = spark.createDataFrame(list(cases), "sku string, mod_product_name string")
    found = [
        {
            name.removeprefix("variant"): value
            for name, value in row.items()
            if value is not None
        }
        for row in sold.select(*map(variants.variant, variants.PHRASES))
        .toArrow()
        .to_pylist()
    ]
    assert found == list(cases.values())


def test_the_item_fact_adds_a_bag_and_repeats_codes_listed_twice(spark):
    lines = create_lines_df(
        spark,
        make_product_line(
            "p", "a", additional_charge=1, tax_amount=1, tax_percentage=12.5
        ),
        make_product_line("q", "a", 40, sku="TEA0002-L", tax_percentage=10),
        make_product_line("r", "missing"),
    )
    orders = create_orders_df(
        spark, order("a", total_additional_final_amount=7, total_tax_amount=11)
    )
    listings = [
        ("COF0001", "ID"),
        ("COF0001", "ID"),
        ("TEA0002", "SG"),
        ("TEA0002", "TH"),
    ]
    master = create_df(
        spark, schemas.PRODUCT_MASTER, *({"sic": s, "country": c} for s, c in listings)
    )
    fact = item_fact(lines, orders, master)
    assert fact.dtypes == list(ITEM_FACT.items())
    assert len(fact.columns) == 95
    assert sorted_tuples(
        fact, "sic", "items_subTotal", "items_total", "items_taxCode"
    ) == [
        ("COF0001", 111, 89, "12.5"),
        ("COF0001", 111, 89, "12.5"),
        ("OTH0019", 7, 7, "12.5"),
        ("TEA0002", 40, 40, "10"),
    ]


def test_item_sales_are_the_item_facts_own_rows_and_columns(spark, tangled_dir):
    raw = RawTables(spark, tangled_dir)
    tables = (raw.lines, raw.orders, raw.product_master)
    sales = item_sales(*tables, with_variants=True).drop("trx_numbers")
    assert_rows_equal(sales, item_fact(*tables).select(*sales.columns))


def test_shares_add_up_to_what_was_shared(spark, sample_dir):
    raw = RawTables(spark, sample_dir("sf0.01"))
    factors = items.build_bundle_components(raw.lines, raw.orders).groupBy(
        "parent_order_detail_id"
    )
    totals = factors.agg(F.round(F.sum("bnd_factor"), 9).alias("total")).select("total")
    assert sorted_tuples(totals.dropna().distinct()) == [(1,)]


def test_reconciliation_flags_each_kind_of_disagreement(spark):
    orders = create_orders_df(
        spark,
        order("cancelled", status="cancelled"),
        order("close", 100.0005),
        order("exact"),
        order("half cent", 100.125),
        order("no lines"),
        order("off", 100.002),
        order("refunded", payment_status="refunded"),
        order("taxed", total_tax_amount=11),
        order("undated", order_date=None),
    )
    sold = [row.order_id for row in orders.collect() if row.order_id != "no lines"]
    lines = create_lines_df(
        spark, *(make_product_line(name, name, tax_amount=1) for name in sold)
    )
    report = reconcile(item_sales(lines, orders), order_fact(orders))
    assert sorted_tuples(report, "RefId", "Is_Anomaly", *DIFFERENCE_COLUMNS) == [
        ("close", False, 0, 0, 0, 0),
        ("exact", False, 0, 0, 0, 0),
        ("half cent", True, -0.13, 0, -0.13, 0),
        ("no lines", True, -100, 0, -100, 0),
        ("off", True, 0, 0, 0, 0),
        ("refunded", True, -100, 0, -100, 0),
        ("taxed", True, 0, 0, -22, 0),
        ("undated", True, -100, 0, -100, 0),
        ("undated", True, 100, 0, 100, 0),
    ]
