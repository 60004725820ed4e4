"""Active and new sellers per month on hand-built rows."""

import datetime as dt

from souk.operators import sales


def test_active_and_new_sellers(spark):
    orders = spark.createDataFrame(
        [("o1", dt.datetime(2018, 1, 5)), ("o2", dt.datetime(2018, 1, 20)), ("o3", dt.datetime(2018, 2, 1)),
         ("o4", dt.datetime(2018, 3, 9))],
        "order_id string, purchase_ts timestamp_ntz",
    )
    # s1 sells in January twice and again in March; s2 starts in February;
    # the line without a seller and the line of an unknown order are left out
    items = spark.createDataFrame(
        [("o1", "s1"), ("o2", "s1"), ("o2", "s1"), ("o3", "s2"), ("o4", "s1"), ("o4", "s2"),
         ("o3", None), ("gone", "s3")],
        "order_id string, seller_id string",
    )
    got = {r.month: (r.active_sellers, r.new_sellers)
           for r in sales.seller_monthly_active_counts(orders, items).collect()}
    assert got == {"2018-01": (1, 1), "2018-02": (1, 1), "2018-03": (2, 0)}
