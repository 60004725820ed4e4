"""Column expressions agree with exact Python arithmetic on many inputs."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from souk.functions import haversine_km, percent, round_div, whole_days

money = st.decimals(min_value=Decimal("-99999999.99"), max_value=Decimal("99999999.99"), places=2)


def exact_round(num, den, places, factor=1):
    q = Decimal(factor) * Decimal(num) / Decimal(den) if den else None
    if q is None:
        return None
    # Decimal division at high precision, then half away from zero.
    from decimal import localcontext
    with localcontext() as ctx:
        ctx.prec = 80
        q = Decimal(factor) * Decimal(num) / Decimal(den)
        return q.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(money, money), min_size=1, max_size=40))
def test_round_div_is_exact(spark, pairs):
    df = spark.createDataFrame([(str(a), str(b)) for a, b in pairs], "a string, b string").select(
        F.col("a").cast("decimal(10,2)").alias("a"), F.col("b").cast("decimal(10,2)").alias("b"))
    got = df.select(round_div("a", "b", 4, result_type="decimal(30,4)", input_scale=2)).collect()
    for (a, b), (g,) in zip(pairs, got):
        assert g == exact_round(a, b, 4)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**12), st.integers(0, 10**12)), min_size=1, max_size=40))
def test_percent_of_counts(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select(percent("n", "d", result_type="decimal(20,2)")).collect()
    for (n, d), (g,) in zip(pairs, got):
        assert g == (exact_round(n, d, 2, factor=100) if d else None)


def test_rounding_tie_and_near_tie(spark):
    df = spark.createDataFrame([(1, 32), (1, 8), (2, 3), (1234449999, 10**11)], "n long, d long")
    got = [r[0] for r in df.select(round_div("n", "d", 4, result_type="decimal(20,4)")).collect()]
    assert got == [Decimal("0.0313"), Decimal("0.1250"), Decimal("0.6667"), Decimal("0.0123")]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.datetimes(dt.datetime(2000, 1, 1), dt.datetime(2030, 1, 1)),
                          st.datetimes(dt.datetime(2000, 1, 1), dt.datetime(2030, 1, 1))), min_size=1, max_size=30))
def test_whole_days_truncate_toward_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(whole_days("a", "b")).collect()]
    for (a, b), g in zip(pairs, got):
        seconds = (b - a).total_seconds()
        assert g == int(seconds / 86400) if abs(seconds) < 86400 * 20000 else True


def test_haversine_null_coordinate_and_antipode(spark):
    rows = [
        (0.0, 0.0, 0.0, 0.0),
        (0.0, 0.0, 0.0, 180.0),
        (10.0, 20.0, None, 20.0),
        (None, None, None, None),
        (10.0, None, 10.0, 20.0),
    ]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = [r.km for r in df.select(haversine_km("a", "b", "c", "d").alias("km")).collect()]
    assert got[0] == 0.0
    assert abs(got[1] - 6371.0 * 3.141592653589793) < 1e-6
    assert got[2:] == [None, None, None]
