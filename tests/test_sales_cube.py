"""The sales cube on the example extracts, with subtotals worked out by hand."""

from decimal import Decimal

from souk import jobs
from tests.conftest import write_extracts
from tests.example_data import TABLES


def test_subtotals_count_orders_and_persons_once(spark, tmp_path):
    cube = jobs.published_sales_cube(spark, write_extracts(str(tmp_path), TABLES))
    rows = {(r.period, r.all_categories, r.product_category, r.all_states, r.customer_state): tuple(r)[5:] for r in cube.collect()}
    # Four lines of three known orders; o1 and o2 belong to the same person.
    total = rows["all", True, None, True, None]
    assert total == (4, 3, 2, Decimal("43.01"), Decimal("9.51"))
    assert rows["2018", True, None, True, None] == rows["2018-01", True, None, True, None] == total
    # o1 holds books and art; its order counts in both.
    assert rows["all", False, "BOOKS", True, None][:3] == (2, 2, 2)
    assert rows["all", False, "ART", True, None][:3] == (1, 1, 1)
    # "Livros" finds no translation: lines without a category are a group of their own.
    assert rows["all", False, None, True, None][:3] == (1, 1, 1)
