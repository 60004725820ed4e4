"""Delivery outcome by customer-seller distance band, against a brute-force count."""

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

from souk.operators import delivery

# Made-up zips and coordinates for the test: Z0 and Z1 about 61 km apart,
# Z2 about 360 km from Z0, Z3 a few thousand km away; Z9 has no coordinates.
GEO = [
    ("Z0", -23.55, -46.63),
    ("Z1", -23.00, -46.63),
    ("Z2", -22.90, -43.20),
    ("Z3", -3.10, -60.00),
]
CUSTOMERS = [("c1", "Z0"), ("c2", "Z2"), ("c3", "Z9"), ("c4", "Z3"), ("c5", None)]
SELLERS = [("s1", "Z0"), ("s2", "Z1"), ("s3", "Z3")]
DAY = dt.datetime(2018, 3, 1)
# (order, customer, delivered, is_late, lead_time_days)
ORDERS = [
    ("o1", "c1", DAY, 0, 4),
    ("o2", "c2", DAY, 1, 12),
    ("o3", "c3", DAY, 0, 3),
    ("o4", "c4", None, 0, None),
    ("o5", "c5", DAY, 1, 20),
    ("o6", "c1", DAY, 0, 7),
]
# (order, seller, freight); repeated rows are separate lines
ITEMS = [
    ("o1", "s1", "5.00"),
    ("o1", "s2", "7.50"),
    ("o1", "s2", "7.50"),
    ("o2", "s1", "10.00"),
    ("o3", "s3", "3.25"),
    ("o4", "s1", "30.00"),
    ("o5", "s2", "1.00"),
    ("o6", "s3", "8.00"),
    ("o6", "s9", "2.00"),
    ("gone", "s1", "99.00"),
]
STARTS = (0, 100, 250, 500, 1000, 2000)


def _km(a, b):
    (la1, lo1), (la2, lo2) = a, b
    p1, p2 = math.radians(la1), math.radians(la2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lo2 - lo1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def _band(km):
    if km is None:
        return "unknown", None
    lo = max(s for s in STARTS if km >= s)
    i = STARTS.index(lo)
    return (f"{lo}+" if i == len(STARTS) - 1 else f"{lo}-{STARTS[i + 1]}"), lo


def _brute_force():
    geo = {z: (la, lo) for z, la, lo in GEO}
    cust = dict(CUSTOMERS)
    sell = dict(SELLERS)
    orders = {o[0]: o for o in ORDERS}
    pairs = defaultdict(lambda: [0, Decimal(0)])
    for oid, sid, freight in ITEMS:
        if oid in orders:
            pairs[(oid, sid)][0] += 1
            pairs[(oid, sid)][1] += Decimal(freight)
    bands = defaultdict(list)
    for (oid, sid), (lines, freight) in pairs.items():
        _, cid, delivered, late, lead = orders[oid]
        c, s = geo.get(cust.get(cid)), geo.get(sell.get(sid))
        km = _km(c, s) if c and s else None
        bands[_band(km)].append((km, lines, freight, delivered, late, lead))
    out = {}
    for (label, start), rows in bands.items():
        delivered = [r for r in rows if r[3] is not None]
        late = sum(1 for r in rows if r[4] == 1)
        kms = [r[0] for r in rows if r[0] is not None]
        lines = sum(r[1] for r in rows)
        out[label] = (
            start, len(rows), len(delivered), late,
            round(100 * late / len(delivered), 2) if delivered else None,
            sum(r[5] for r in delivered) / len(delivered) if delivered else None,
            sum(kms) / len(kms) if kms else None,
            lines, float(sum(r[2] for r in rows)) / lines,
        )
    return out


def test_bands_match_brute_force(spark):
    orders = spark.createDataFrame(
        ORDERS, "order_id string, customer_id string, delivered_customer_ts timestamp_ntz, "
        "is_late_int int, lead_time_days int",
    )
    customers = spark.createDataFrame(CUSTOMERS, "customer_id string, customer_zip string")
    sellers = spark.createDataFrame(SELLERS, "seller_id string, seller_zip string")
    geolocation = spark.createDataFrame(
        GEO, "geolocation_zip string, geolocation_lat double, geolocation_lng double"
    )
    items = spark.createDataFrame(
        [(o, s, Decimal(f)) for o, s, f in ITEMS], "order_id string, seller_id string, freight_price decimal(10,2)"
    )
    result = delivery.customer_delivery_distance_effect(orders, customers, items, sellers, geolocation)
    assert result.columns == [
        "distance_band", "band_start_km", "pairs", "delivered_pairs", "late_pairs", "late_pct",
        "avg_lead_time_days", "avg_distance_km", "lines", "avg_freight_per_line",
    ]
    got = {
        r.distance_band: (
            r.band_start_km, r.pairs, r.delivered_pairs, r.late_pairs,
            None if r.late_pct is None else float(r.late_pct),
            r.avg_lead_time_days, r.avg_distance_km, r.lines, r.avg_freight_per_line,
        )
        for r in result.collect()
    }
    want = _brute_force()
    assert set(got) == set(want) == {"0-100", "250-500", "2000+", "unknown"}
    for band, row in want.items():
        for g, w in zip(got[band], row):
            assert (g is None and w is None) or math.isclose(g, w, rel_tol=1e-9), band
    # o1's two sellers fall in one band; o6's missing seller and o5's missing zip are unknown
    assert got["0-100"][1] == 2 and got["unknown"][1] == 3
