"""Forecasts beat the simple answers on the samples, and have defined results without a past."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from souk import jobs
from tests.conftest import write_extracts
from tests.example_data import TABLES


@pytest.fixture(scope="module")
def sample(data_dir):
    return os.path.join(data_dir, "sf0.1")


def test_demand_forecast_beats_repeating_the_last_four_weeks(spark, sample):
    rows = jobs.category_demand_forecast(spark, sample).toPandas()
    assert set(rows.groupby("product_category", dropna=False).size()) == {56}
    assert (rows.forecast_lines >= 0).all() and rows[rows.phase == "forecast"].actual_lines.isna().all()
    totals = rows[rows.phase == "backtest"].groupby("product_category", dropna=False)[["forecast_lines", "actual_lines"]].sum()
    start = rows[rows.phase == "backtest"].day.min()
    raw = jobs.fact_logistics(spark, sample).where(
        F.col("purchase_date").between(start - dt.timedelta(days=28), start - dt.timedelta(days=1))
    )
    names = jobs.dim_product(spark, sample).select("product_id", "product_category")
    before = raw.join(names, "product_id", "left").groupBy("product_category").count().toPandas()
    repeated = before.set_index("product_category")["count"].reindex(totals.index).fillna(0)
    missed = (totals.forecast_lines - totals.actual_lines).abs().sum()
    assert missed < (repeated - totals.actual_lines).abs().sum()


def test_late_risk_beats_the_constant_answer(spark, sample):
    rows = jobs.late_delivery_risk(spark, sample).toPandas()
    assert rows.late_probability.between(0, 1).all() and rows.order_id.is_unique
    cutoff = rows.purchase_ts.min().replace(day=1).normalize()
    orders = jobs.silver_orders(spark, sample)
    share = orders.where(F.col("delivered_customer_ts") < F.lit(cutoff.to_pydatetime())).agg(F.avg("is_late_int")).first()[0]
    known = rows[rows.is_late.notna()]
    assert ((known.late_probability - known.is_late) ** 2).mean() < ((share - known.is_late) ** 2).mean()
    by_kind = known.groupby("is_late").late_probability.mean()
    assert by_kind[1] > by_kind[0]


def test_few_rows_and_none(spark, tmp_path):
    folder = write_extracts(str(tmp_path / "few"), TABLES)
    risk = {r.order_id: r.late_probability for r in jobs.late_delivery_risk(spark, folder, dt.datetime(2018, 1, 1)).collect()}
    assert risk == dict.fromkeys(["o1", "o2", "o3", "o4", "o5"], 0.0)  # nothing was delivered before
    days = jobs.category_demand_forecast(spark, folder).where("phase = 'backtest'").groupBy().sum("forecast_lines", "actual_lines")
    assert tuple(days.first()) == (0.0, 4)  # there are no earlier days to forecast from
    empty = write_extracts(str(tmp_path / "none"), {source: [] for source in TABLES})
    assert jobs.late_delivery_risk(spark, empty).count() == jobs.category_demand_forecast(spark, empty).count() == 0
