"""Quality reports find exactly the violations planted in a small marketplace."""

import pytest

from souk import jobs
from tests.conftest import write_extracts
from tests.example_data import ITEMS, ORDERS, PRODUCTS, TABLES


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Key violations, orphans and repeats; every value still parses."""
    tables = dict(TABLES)
    tables["raw_orders"] = ORDERS + [ORDERS[0]]                                   # repeated order id
    tables["raw_order_items"] = ITEMS + [ITEMS[0],                                # line sent twice
                                         ("o2", "2", "p404", "s9", "2018-01-02 00:00:00", "1.50", "1.00")]
    tables["raw_products"] = PRODUCTS + [("p4", "Artes ", "3", None, None, None, None, None, None)]
    return write_extracts(str(tmp_path_factory.mktemp("planted")), tables)


@pytest.fixture(scope="module")
def unparsable(tmp_path_factory):
    """Values the typing step must reject."""
    tables = dict(TABLES)
    tables["raw_order_items"] = ITEMS + [("o2", "2", "p1", "s1", "2018-01-02 00:00:00", "1,5", "1.00"),
                                         ("o2", "3", "p1", "s1", "2018-01-02 00:00:00", "100000000", " 2 ")]
    tables["raw_products"] = PRODUCTS + [("p4", "artes", "x", None, None, None, None, None, None)]
    tables["raw_orders"] = ORDERS + [("o6", "c1", "shipped", "2018-02-30 10:00:00", None, None, None, "2018-03-01")]
    return write_extracts(str(tmp_path_factory.mktemp("unparsable")), tables)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_primary_keys(spark, planted):
    found = rows(jobs.primary_key_check(spark, planted))
    assert ("orders", "o1", 2) in found
    # o1 line 1 arrives twice and the repeated order row doubles every o1 line.
    assert ("fact_order_items", "o1|1", 4) in found
    assert ("fact_order_items", "o1|3", 2) in found
    assert ("dim_customer", "c1", 2) not in found


def test_foreign_keys(spark, planted):
    found = {(t, c, v) for t, c, v, _ in rows(jobs.foreign_key_check(spark, planted))}
    assert ("fact_logistics", "product_id", "p404") in found
    assert ("fact_order_items", "seller_id", "s9") in found
    assert not any(c == "customer_id" for _, c, _ in found)


def test_invalid_values(spark, unparsable):
    found = rows(jobs.invalid_value_report(spark, unparsable))
    assert found == [
        ("raw_order_items", "price", "1,5", 1),
        ("raw_order_items", "price", "100000000", 1),
        ("raw_orders", "order_purchase_timestamp", "2018-02-30 10:00:00", 1),
        ("raw_products", "product_name_lenght", "x", 1),
    ]
    with pytest.raises(Exception):
        jobs.silver_order_items(spark, unparsable).collect()


def test_orphans_and_repeats(spark, planted):
    orphans = {(r.child_table, r.child_column): (r.orphan_rows, r.orphan_values)
               for r in jobs.orphan_reference_report(spark, planted).collect()}
    assert len(orphans) == 6
    assert orphans[("raw_order_items", "order_id")] == (1, 1)      # o9
    assert orphans[("raw_order_items", "product_id")] == (1, 1)    # p404
    assert orphans[("raw_order_payments", "order_id")] == (1, 1)
    assert orphans[("raw_orders", "customer_id")] == (0, 0)
    repeats = {r.table_name: (r.total_rows, r.repeated_rows, r.repeated_groups)
               for r in jobs.duplicate_row_report(spark, planted).collect()}
    assert repeats["raw_orders"] == (6, 1, 1)
    assert repeats["raw_order_items"] == (7, 1, 1)
    assert repeats["raw_sellers"] == (1, 0, 0)


def test_translation_gaps(spark, planted):
    gaps = {r.category_name: (r.product_count, r.item_lines, r.near_match)
            for r in jobs.category_translation_gaps(spark, planted).collect()}
    assert gaps == {"Livros": (1, 1, True), "Artes ": (1, 0, True)}
