"""Golden results on a hand-built marketplace."""

import datetime as dt
from decimal import Decimal

import pytest

from souk import jobs
from tests.conftest import write_extracts
from tests.example_data import TABLES


@pytest.fixture(scope="module")
def raw_dir(tmp_path_factory):
    return write_extracts(str(tmp_path_factory.mktemp("example")), TABLES)


def by_key(df, key="order_id"):
    return {r[key]: r for r in df.collect()}


def ts(day, hhmm):
    h, m = map(int, hhmm.split(":"))
    return dt.datetime(2018, 1, day, h, m)


def test_orders_timeline_repair(spark, raw_dir):
    o = by_key(jobs.silver_orders(spark, raw_dir))
    expected = {
        "o1": (ts(1, "10:00"), ts(3, "09:00"), "Valid", 1, -1, 6, 0),
        "o2": (ts(3, "06:00"), ts(5, "12:00"), "Swapped Dates", -2, 0, 5, 1),
        "o3": (ts(4, "08:00"), ts(5, "09:00"), "Imputed Carrier Date", None, 0, 6, 0),
        "o4": (ts(6, "08:00"), None, "Valid", None, None, None, 0),
        "o5": (ts(2, "08:00"), ts(7, "08:00"), "Valid", None, None, None, 0),
    }
    for oid, want in expected.items():
        r = o[oid]
        got = (r.purchase_ts, r.delivered_carrier_ts, r.logistics_quality_flag, r.seller_to_carrier_lead_time,
               r.delay_days, r.lead_time_days, r.is_late_int)
        assert got == want, oid


def test_fact_sales_totals(spark, raw_dir):
    f = by_key(jobs.fact_sales(spark, raw_dir))
    assert set(f) == {"o1", "o2", "o3", "o4", "o5"}
    assert (f["o1"].total_item_sales, f["o1"].total_freight, f["o1"].total_cost) == (
        Decimal("42.00"), Decimal("3.50"), Decimal("45.500000"))
    assert (f["o1"].total_amount_paid, f["o1"].total_installment_number) == (Decimal("45.50"), 2)
    assert (f["o3"].total_item_sales, f["o3"].total_freight, f["o3"].total_cost) == (
        Decimal("1.01"), Decimal("1.01"), Decimal("2.010000"))
    assert (f["o3"].total_amount_paid, f["o3"].total_installment_number) == (Decimal("0.00"), 0)
    assert f["o4"].total_cost is None and f["o4"].total_amount_paid == Decimal("0.00")
    assert f["o2"].purchase_date_key == dt.date(2018, 1, 3)


def test_logistics_mart(spark, raw_dir):
    m = by_key(jobs.mv_logistics_kpi(spark, raw_dir))
    assert (m["o1"].volume_cm3, m["o1"].freight_ratio) == (Decimal("60.000000"), Decimal("0.0833"))
    assert (m["o2"].volume_cm3, m["o2"].freight_ratio) == (Decimal("1.000000"), None)
    assert m["o3"].freight_ratio == Decimal("1.0000")
    assert m["o4"].volume_cm3 is None
    assert [m[o].purchase_to_carrier_days for o in ("o1", "o2", "o3", "o4", "o5")] == [1, 2, 1, None, 5]
    assert m["o1"].powerbi_cust_map_address == "SÃO PAULO, SP, 01001"
    assert m["o3"].powerbi_cust_map_address is None


def test_sales_mart_order_and_categories(spark, raw_dir):
    rows = jobs.mv_sales_kpi(spark, raw_dir).collect()
    assert [r.order_id for r in rows] == ["o4", "o3", "o2", "o5", "o1"]
    m = {r.order_id: r for r in rows}
    assert m["o1"].product_category == "ART, BOOKS"
    assert (m["o1"].total_items, m["o1"].total_item_value) == (3, Decimal("45.500000"))
    assert m["o2"].product_category == "N/A"
    assert m["o3"].product_category == "BOOKS"
    assert (m["o4"].total_items, m["o4"].total_item_value, m["o4"].total_amount_paid) == (0, 0, 0)


def test_installment_mart(spark, raw_dir):
    rows = [tuple(r) for r in jobs.mv_payment_installment_agg(spark, raw_dir).collect()]
    assert rows == [
        (1, 2, Decimal("3.50"), Decimal("10.50"), Decimal("66.67")),
        (3, 1, Decimal("40.00"), Decimal("40.00"), Decimal("33.33")),
    ]


def test_addresses_products_reviews(spark, raw_dir):
    c = by_key(jobs.dim_customer(spark, raw_dir), "customer_id")
    assert c["c1"].powerbi_cust_map_address == "SÃO PAULO, SP, 01001"
    assert c["c2"].customer_state == "S"
    assert (c["c3"].customer_state, c["c3"].powerbi_cust_map_address) == ("RJ", None)
    p = by_key(jobs.silver_products(spark, raw_dir), "product_id")
    assert (p["p1"].product_category, p["p1"].volume_cm3) == ("BOOKS", Decimal("60.000000"))
    assert (p["p2"].product_category, p["p2"].volume_cm3) == ("ART", None)
    assert (p["p3"].product_category, p["p3"].volume_cm3) == (None, Decimal("1.000000"))
    r = jobs.silver_order_reviews(spark, raw_dir).collect()[0]
    assert (r.review_score, r.review_title) == (5, "")
    assert r.review_message == 'fine, "really"\nthanks'


def test_geolocation_keeps_lowest_latitude(spark, raw_dir):
    g = by_key(jobs.silver_geolocation(spark, raw_dir), "geolocation_zip")
    assert set(g) == {"01001", "20000"}
    assert g["01001"].geolocation_city == "B"  # sorting latitude as text would pick A
    assert g["20000"].geolocation_city == "D" and g["20000"].geolocation_lat is None


def test_calendar(spark, raw_dir):
    days = jobs.dim_date(spark, raw_dir).orderBy("date_key").collect()
    assert [d.date_key for d in days] == [dt.date(2018, 1, i) for i in range(1, 7)]
    assert (days[0].month_name, days[0].weekday_name) == ("January  ", "Monday   ")


def test_line_facts(spark, raw_dir):
    rows = jobs.fact_logistics(spark, raw_dir).collect()
    ratios = sorted((r.freight_ratio for r in rows), key=lambda x: (x is None, x))
    assert ratios == [Decimal("0.0313"), Decimal("0.1429"), Decimal("0.2500"), Decimal("1.0000"), None]
    orphan = [r for r in jobs.fact_order_items(spark, raw_dir).collect() if r.order_id == "o9"][0]
    assert orphan.customer_id is None and orphan.purchase_date_key is None
    assert jobs.foreign_key_check(spark, raw_dir).count() == 0
