"""Test iterative algorithms against brute-force results on cases missing from the sample data."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, groupby
from random import Random

from tests.comparing import sorted_tuples
from tests.rows import (
    create_df,
    create_lines_df,
    make_modifier_line,
    order,
    create_orders_df,
    make_product_line,
    update,
)
from tillbook.operators.ancestry import resolve_roots
from tillbook.operators.baskets import find_frequent_itemsets
from tillbook.operators.history import build_status_history
from tillbook.operators.identity import resolve_identities
from tillbook.sources import schemas


def test_identity_resolution_handles_long_chains_and_high_degree_contacts(spark):
    # All phone numbers and emails are synthetic test data.
    accounts = [f"c{i:03}" for i in range(400)]
    Random(1).shuffle(accounts)
    chained_accounts = accounts[:300]
    shared_phone_accounts = accounts[300:390]
    isolated_accounts = accounts[390:]

    def make_order(account, phone, email):
        return order(
            "a", customer_id=account, customer_phone_number=phone, customer_email=email
        )

    rows = [
        make_order(
            account, f"+1 ({i // 2})", f" {'Pp'[i % 2]}{(i + 1) // 2}@example.com"
        )
        for i, account in enumerate(chained_accounts)
    ]
    rows += [make_order(account, "0-99999", None) for account in shared_phone_accounts]
    rows += [make_order(account, "0000", "-") for account in isolated_accounts]
    rows.append(make_order(None, "099999", "p0@example.com"))

    components = [
        chained_accounts,
        shared_phone_accounts,
        *([account] for account in isolated_accounts),
    ]
    expected = [
        (account, min(component), len(component))
        for component in components
        for account in component
    ]
    assert sorted_tuples(resolve_identities(create_orders_df(spark, *rows))) == sorted(
        expected
    )


def test_resolve_roots_matches_sequential_traversal(spark):
    rng = Random(2)
    parents = {f"deep{n}": f"deep{n - 1}" if n else None for n in range(70)}
    parents |= {f"ring{n}": f"ring{(n + 1) % 16}" for n in range(16)}
    parents |= {f"cut{n}": f"cut{n - 1}" for n in range(20)}
    parents["self"] = "self"
    for n in range(100):
        parents[f"leaf{n}"] = rng.choice(list(parents))

    def walk_to_root(start):
        path = [start]
        while path[-1] in parents and parents[path[-1]] is not None:
            if parents[path[-1]] in path:
                return start, "loop", None, None
            path.append(parents[path[-1]])
        rooted_result = (start, "rooted", path[-1], len(path) - 1)
        return rooted_result if path[-1] in parents else (start, "broken", None, None)

    rows = [
        make_modifier_line(line_id, "a", parent_id)
        for line_id, parent_id in parents.items()
    ]
    rows += [
        make_modifier_line("deep5", "b", "self"),
        make_modifier_line("deep6", "b", None),
    ]
    assert sorted_tuples(resolve_roots(create_lines_df(spark, *rows))) == sorted(
        map(walk_to_root, parents)
    )


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = Random(3)
    product_codes = [f"COF{i:04}" for i in range(60)]
    baskets = [rng.sample(product_codes[:12], rng.randrange(1, 7)) for _ in range(150)]
    baskets += [product_codes[5:30]] * 5 + [product_codes[:40]]
    rows = [
        make_product_line("line", str(i), sku=f"{code}-{size}")
        for i, basket in enumerate(baskets)
        for code in basket
        for size in "SL"
    ]
    rows += [
        make_product_line("line", "0", sku=None),
        make_modifier_line("line", "0", None, sku=product_codes[20]),
    ]

    itemset_counts = Counter(
        ",".join(itemset)
        for basket in baskets
        for size in (2, 3, 4)
        for itemset in combinations(sorted(basket), size)
    )
    actual = sorted_tuples(
        find_frequent_itemsets(create_lines_df(spark, *rows)),
        "products",
        "basket_count",
    )
    assert actual == sorted(item for item in itemset_counts.items() if item[1] >= 5)


def test_status_periods_are_merged_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = Random(4)
    run_lengths = [1, 2, 150, 1, 30, 3, 60, 1]
    statuses = [
        status
        for n in run_lengths
        for status in [rng.choice(["open", "Open", None])] * n
    ]
    updates = [
        update(n, order("busy", status=status), minute=0)
        for n, status in enumerate(statuses)
    ]
    updates += rng.sample(updates, 20)
    rng.shuffle(updates)

    history = build_status_history(create_df(spark, schemas.ORDER_UPDATES, *updates))
    runs = [(status, len(list(run))) for status, run in groupby(statuses)]
    assert sorted_tuples(history, "version", "status", "update_count") == [
        (version, *run) for version, run in enumerate(runs, start=1)
    ]
    assert sorted_tuples(history.filter("valid_to IS NULL"), "version") == [
        (len(runs),)
    ]
