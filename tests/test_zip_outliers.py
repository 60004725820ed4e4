"""Coordinate rows far from their zip's median point, against a brute-force count."""

import glob
import math
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq

from souk.operators import quality

COLUMNS = "geolocation_zip_code_prefix string, geolocation_lat string, geolocation_lng string, " \
          "geolocation_city string, geolocation_state string"


def _km(la1, lo1, la2, lo2):
    p1, p2 = math.radians(la1), math.radians(la2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lo2 - lo1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def _lower_median(values):
    values = sorted(values)
    return values[math.ceil(len(values) / 2) - 1]


def _brute_force(rows, max_km=100.0):
    placed = [
        (z.strip(), Decimal(la.strip()), Decimal(lo.strip()), city.strip().upper(), state[:2].strip().upper())
        for z, la, lo, city, state in rows
        if z is not None and la is not None and lo is not None
    ]
    by_zip = defaultdict(list)
    for r in placed:
        by_zip[r[0]].append(r)
    out = {}
    for point, n in Counter(placed).items():
        group = by_zip[point[0]]
        m_lat = _lower_median([float(r[1]) for r in group])
        m_lng = _lower_median([float(r[2]) for r in group])
        km = _km(float(point[1]), float(point[2]), m_lat, m_lng)
        if km > max_km:
            out[point] = (n, len(group), m_lat, m_lng, km)
    return out


def _run(spark, rows):
    raw = spark.createDataFrame(rows, COLUMNS)
    result = quality.zip_coordinate_outliers(raw)
    return {
        (r.geolocation_zip, r.geolocation_lat, r.geolocation_lng, r.geolocation_city, r.geolocation_state):
            (r.rows, r.zip_rows, r.median_lat, r.median_lng, r.distance_km)
        for r in result.collect()
    }


def _same(got, want):
    assert set(got) == set(want)
    for key, row in want.items():
        for g, w in zip(got[key], row):
            assert math.isclose(g, w, rel_tol=1e-9, abs_tol=1e-9), key


def test_hand_built_rows(spark):
    # Made-up coordinate rows: one zip has a repeated row, a padded zip, and
    # one point on another continent; others test single rows and gaps.
    rows = [
        ("01000", "-23.5", "-46.6", "sao paulo", "SP"),
        ("01000", "-23.5", "-46.6", "sao paulo", "SP"),
        (" 01000 ", "-23.6", "-46.7", "Sao Paulo ", "sp"),
        ("01000", "40.0", "-8.0", "sao paulo", "SP"),
        ("02000", "10.0", "10.0", "x", "RJ"),
        ("03000", None, "-43.0", "y", "RJ"),
        ("03000", "-22.9", "-43.2", "y", "RJ"),
        (None, "50.0", "50.0", "z", "MG"),
    ]
    got = _run(spark, rows)
    want = _brute_force(rows)
    _same(got, want)
    assert list(got) == [("01000", Decimal("40.0"), Decimal("-8.0"), "SAO PAULO", "SP")]
    assert got[list(got)[0]][:2] == (1, 4)


def test_sample_matches_brute_force(spark, data_dir):
    (path,) = glob.glob(os.path.join(data_dir, "sf0.001", "raw_geolocation*.parquet"))
    rows = [tuple(r.values()) for r in pq.read_table(path).to_pylist()]
    _same(_run(spark, rows), _brute_force(rows))
