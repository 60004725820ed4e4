"""Installment plans per customer state on hand-built rows."""

from decimal import Decimal

from souk.operators import sales


def test_plans_per_state(spark):
    orders = spark.createDataFrame(
        [("o1", "c1"), ("o2", "c1"), ("o3", "c2"), ("o4", "c9")], "order_id string, customer_id string"
    )
    customers = spark.createDataFrame([("c1", "SP"), ("c2", "RJ")], "customer_id string, customer_state string")
    # o1 pays one plan in two rows and a second plan; "gone" has no order; c9 has no customer row.
    # SP totals 60.01, so its shares are 15.00 / 60.01 = 25.00% and 45.01 / 60.01 = 75.00%.
    payments = spark.createDataFrame(
        [("o1", 1, Decimal("10.00")), ("o1", 1, Decimal("5.00")), ("o1", 3, Decimal("30.00")),
         ("o2", 3, Decimal("15.01")), ("o3", 1, Decimal("7.00")), ("o4", 2, Decimal("1.00")),
         ("gone", 1, Decimal("99.00"))],
        "order_id string, installments int, payment_value decimal(10,2)",
    )
    got = {
        (r.customer_state, r.installments): tuple(r)[2:]
        for r in sales.installment_plan_by_state(orders, customers, payments).collect()
    }
    assert got == {
        ("SP", 1): (1, Decimal("15.00"), Decimal("15.00"), Decimal("25.00")),
        ("SP", 3): (2, Decimal("45.01"), Decimal("22.51"), Decimal("75.00")),
        ("RJ", 1): (1, Decimal("7.00"), Decimal("7.00"), Decimal("100.00")),
        (None, 2): (1, Decimal("1.00"), Decimal("1.00"), Decimal("100.00")),
    }
