"""Address history, recommendations, parcels on the road and review words, on rows made up for the tests."""

import datetime as dt

import pytest

from souk import jobs
from souk.operators import delivery, persons
from tests.conftest import write_extracts
from tests.example_data import TABLES


def day(n: int) -> str:
    return f"2023-05-{n:02d} 12:00:00"


def order(i, customer, bought=1, sent=None, arrived=None, promised=9, status="delivered"):
    at = [None if d is None else day(d) for d in (bought, bought, sent, arrived)]
    return (f"o{i}", customer, status, *at, f"2023-05-{promised:02d} 00:00:00")


def test_return_to_an_old_address_starts_a_new_period(spark, tmp_path):
    homes = [("1001", "santos"), (" 01001", "SANTOS "), ("22000", "rio"), ("01001", "santos"), ("01001", "são vicente")]
    customers = [(f"c{i}", "anna", zip_code, city, "SP") for i, (zip_code, city) in enumerate(homes)]
    orders = [order(i, f"c{i}", bought=i + 1) for i in range(5)]
    folder = write_extracts(str(tmp_path), TABLES | {"raw_customers": customers, "raw_orders": orders})
    rows = sorted(jobs.customer_address_history(spark, folder).collect(), key=lambda r: r.period_no)
    assert [(r.period_no, r.zip, r.city, r.orders, r.valid_from.day, r.is_current) for r in rows] == [
        (1, "01001", "SANTOS", 2, 1, False), (2, "22000", "RIO", 1, 3, False), (3, "01001", "SANTOS", 2, 4, True),
    ]
    assert [r.valid_to for r in rows] == [rows[1].valid_from, rows[2].valid_from, None]


@pytest.mark.parametrize("paired", [1_000, 3])
def test_recommendations_are_the_same_however_persons_are_split(spark, monkeypatch, paired):
    monkeypatch.setattr(persons, "PAIRED", paired)
    # Anna buys p00 to p12 in two orders, Ben p00 and p01 (twice), Carl only p12.
    orders = spark.createDataFrame([("a1", "c1"), ("a2", "c2"), ("b", "c3"), ("c", "c4")], "order_id string, customer_id string")
    customers = spark.createDataFrame(
        [("c1", "anna"), ("c2", "anna"), ("c3", "ben"), ("c4", "carl")], "customer_id string, customer_unique_id string"
    )
    lines = [("a1" if i < 6 else "a2", f"p{i:02d}") for i in range(13)] + [("b", "p00"), ("b", "p01"), ("b", "p01"), ("c", "p12"), ("x", "p00")]
    items = spark.createDataFrame(lines, "order_id string, product_id string")
    rows = persons.product_recommendations(orders, customers, items).collect()
    assert len(rows) == 13 * 10
    found = {(r.product_id, r["rank"]): (r.other_product_id, r.common_persons, r.similarity) for r in rows}
    assert found["p00", 1] == ("p01", 2, 1.0)
    assert found["p00", 2] == ("p02", 1, 0.5)
    assert found["p00", 10] == ("p10", 1, 0.5)  # p12 is less similar than any other and is left out
    assert found["p12", 1] == ("p02", 1, 0.5)


def test_undelivered_parcel_stays_on_the_road_to_the_last_day(spark, tmp_path):
    customers = [("c1", "u1", "1", "x", "SP"), ("c2", "u2", "1", "x", "RJ")]
    orders = [
        order(1, "c1", sent=2, arrived=5, promised=4),
        order(2, "c1", sent=3, arrived=3),  # never on the road at the end of a day
        order(3, "c2", sent=4, status=" Shipped", promised=6),
        order(4, "c2", sent=4, status="canceled"),
        order(5, "c2", sent=None, arrived=20),  # was never handed over
        order(6, "c9", sent=7, arrived=8, promised=7),  # unknown customer
    ]
    folder = write_extracts(str(tmp_path), TABLES | {"raw_customers": customers, "raw_orders": orders})
    rows = {(r.day.day, r.customer_state): (r.parcels, r.overdue) for r in jobs.parcels_in_transit_daily(spark, folder).collect()}
    assert rows == {
        (2, "SP"): (1, 0), (3, "SP"): (1, 0), (4, "SP"): (1, 1),
        (4, "RJ"): (1, 0), (5, "RJ"): (1, 0), (6, "RJ"): (1, 1), (7, "RJ"): (1, 1), (8, "RJ"): (1, 1),
        (7, None): (1, 1),
    }


def test_words_keep_accents_and_count_an_answer_once(spark):
    at = dt.datetime(2023, 1, 1)
    answers = [
        ("r1", 5, "Ótimo!", "ótimo😀produto 2x\r\nchegou", "o1", at), ("r1", 5, "Ótimo!", "ótimo😀produto 2x\r\nchegou", "o2", at),
        ("r2", 1, None, "otimo? NÃO", "o3", at), ("r3", 2, "produ", "to", "o4", at), ("r4", 1, " ", None, "o5", at),
    ]
    reviews = spark.createDataFrame(
        answers, "review_id string, review_score int, review_title string, review_message string, order_id string, t timestamp"
    )
    rows = {r.word: tuple(r)[1:] for r in delivery.review_word_scores(reviews).collect()}
    assert rows == {
        "ótimo": (1, 5.0, 0, 1), "produto": (1, 5.0, 0, 1), "x": (1, 5.0, 0, 1), "chegou": (1, 5.0, 0, 1),
        "otimo": (1, 1.0, 1, 0), "não": (1, 1.0, 1, 0), "produ": (1, 2.0, 0, 0), "to": (1, 2.0, 0, 0),
    }
