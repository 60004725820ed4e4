"""Canceled and unavailable orders per seller on hand-built rows."""

from decimal import Decimal

from souk.operators import delivery


def test_status_spellings_and_repeated_lines(spark):
    orders = spark.createDataFrame(
        [("o1", "canceled"), ("o2", " Canceled "), ("o3", "UNAVAILABLE"), ("o4", "delivered"), ("o5", None)],
        "order_id string, order_status string",
    )
    # o1 has two lines of s1 (one order for s1); "gone" has no order and is left out
    items = spark.createDataFrame(
        [("o1", "s1"), ("o1", "s1"), ("o2", "s1"), ("o3", "s1"), ("o4", "s1"),
         ("o4", "s2"), ("o5", "s2"), ("gone", "s2"), ("o1", None)],
        "order_id string, seller_id string",
    )
    got = {r.seller_id: tuple(r)[1:] for r in delivery.seller_cancellation_rates(orders, items).collect()}
    assert got == {
        "s1": (4, 2, 1, Decimal("75.00")),
        "s2": (2, 0, 0, Decimal("0.00")),
        None: (1, 1, 0, Decimal("100.00")),
    }
