"""Tests for parsing embedded JSON arrays. The malformed strings are synthetic test data."""

from __future__ import annotations

from tests.comparing import sorted_tuples
from tests.rows import order, write_tables
from tillbook.functions import json_lists
from tillbook.plans import order_steps, upkeep

INVALID_JSON_ARRAYS = [
    "",
    "null",
    "oops",
    '{"discount_amount": 9}',
    '[{"discount_amount": 9}',
    '[{"discount_name": "cut of',
    '[{"discount_amount": 9}] trailing',
    '[{"discount_amount": 9}]]',
    '[{"discount_amount": 9}],[]',
    '[{"discount_amount": 9}],"more":[]',
    '[{"discount_amount": 9}],"<end>"] junk',
    '[{"discount_amount": 9}],["<end>"]] junk',
    '[{"discount_amount": 9},]',
    "[{'discount_amount': 9}]",
    '[{"discount_amount": NaN}]',
]


def read(spark, json_strings, *fields):
    df = spark.createDataFrame([(text,) for text in json_strings], "list string")
    parsed = df.select(json_lists.entries("list", *fields)).collect()
    return [[tuple(entry) for entry in row[0]] for row in parsed]


def test_invalid_null_and_empty_arrays_have_no_entries(spark):
    json_strings = [*INVALID_JSON_ARRAYS, None, "[]", " [ ] "]
    assert read(spark, json_strings, "discount_amount") == [[]] * len(json_strings)


def test_is_damaged_flags_only_invalid_json_arrays(spark):
    valid_inputs = [None, "[]", " [ 1, {} ]\n"]
    df = spark.createDataFrame(
        [(text,) for text in INVALID_JSON_ARRAYS + valid_inputs], "list string"
    )
    malformed_rows = df.filter(json_lists.is_damaged("list")).collect()
    assert [row.list for row in malformed_rows] == INVALID_JSON_ARRAYS


def test_non_object_elements_keep_their_position(spark):
    text = '[5, null, "{\\"amount\\": 1}", [{"amount": 2}], {"amount": 3}]'
    assert read(spark, [text], "amount") == [[(None,)] * 4 + [(3.0,)]]


def test_amounts_parse_from_numbers_and_decimal_strings(spark):
    cases = {
        "5": 5.0,
        "-1.50": -1.5,
        "1e3": 1000.0,
        "1e100": 1e100,
        "-2.5E-120": -2.5e-120,
        "0.00000000012": 1.2e-10,
        "1" + "0" * 45: 1e45,
        **dict.fromkeys(['"1e3"', "1e999", '"Infinity"', f'"{"9" * 400}"'], None),
        '"1500.00"': 1500.0,
        **dict.fromkeys(
            ['"n/a"', '"5d"', '"1,500"', '""', '" 5"', '"5\\n"', '"NaN"'], None
        ),
        **dict.fromkeys(["null", "true", "[5]", '{"value": 5}'], None),
    }
    json_strings = [f'[{{"amount": {literal}}}]' for literal in cases]
    assert read(spark, json_strings, "amount") == [
        [(amount,)] for amount in cases.values()
    ]


def test_text_is_unescaped_and_nested_values_are_null(spark):
    cases = {
        '"Soir\\u00e9e \\"A\\""': 'Soirée "A"',
        '"{\\"looks\\": \\"nested\\"}"': '{"looks": "nested"}',
        '""': "",
        "10": "10",
        '{"en": "Club"}': None,
        '["Club"]': None,
        "null": None,
    }
    json_strings = [f'[{{"discount_name": {literal}}}]' for literal in cases]
    assert read(spark, json_strings, "discount_name") == [
        [(name,)] for name in cases.values()
    ]


def test_valid_arrays_parse_without_library_session_config(spark, tmp_path):
    json_arrays = {
        "long": f'[{{"note": "{"x" * 21_000_000}", "amount": 5}}]',
        "repeated key": '[{"amount": 5, "x": 1, "x": 1}]',
    }
    orders = [
        order(order_id, transactions=text) for order_id, text in json_arrays.items()
    ]
    data_dir = write_tables(tmp_path, pos_orders=orders)
    new_session = spark.newSession()
    new_session.conf.unset("spark.sql.variant.allowDuplicateKeys")
    payments = order_steps.order_payments(new_session, data_dir)
    assert sorted_tuples(payments, "refId", "paymentMethod1_amount") == [
        (order_id, 5) for order_id in json_arrays
    ]
    assert upkeep.validate_orders(new_session, data_dir).isEmpty()
