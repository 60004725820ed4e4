"""Review scores per product category on hand-built rows."""

from decimal import Decimal

from souk.operators import delivery


def test_review_counts_once_per_category_of_order(spark):
    orders = spark.createDataFrame([("o1",), ("o2",), ("o3",)], "order_id string")
    items = spark.createDataFrame(
        [("o1", "p1"), ("o1", "p1"), ("o1", "p2"), ("o2", "p1"), ("o3", "p9"), ("gone", "p1")],
        "order_id string, product_id string",
    )
    products = spark.createDataFrame([("p1", "TOYS"), ("p2", "BOOKS")], "product_id string, product_category string")
    # o1 has a repeated review row and a second review; o3's product has no category
    reviews = spark.createDataFrame(
        [("r1", "o1", 1), ("r1", "o1", 1), ("r2", "o1", 5), ("r3", "o2", 4), ("r4", "o3", 2), ("r5", "gone", 1)],
        "review_id string, order_id string, review_score int",
    )
    got = {
        r.product_category: tuple(r)[1:]
        for r in delivery.category_review_scores(orders, items, products, reviews).collect()
    }
    assert got == {
        "TOYS": (3, 10 / 3, 1, Decimal("33.33")),
        "BOOKS": (2, 3.0, 1, Decimal("50.00")),
        None: (1, 2.0, 1, Decimal("100.00")),
    }
