"""A small marketplace built by hand, covering the repair and rounding rules.

Every id, name and amount here is made up for the tests.
"""


def t(day: int, hhmm: str) -> str:
    return f"2018-01-{day:02d} {hhmm}:00"


ORDERS = [
    ("o1", "c1", "delivered", t(1, "10:00"), t(1, "11:00"), t(3, "09:00"), t(8, "09:00"), t(10, "00:00")),
    ("o2", "c2", "delivered", t(5, "12:00"), t(5, "13:00"), t(3, "06:00"), t(11, "01:00"), t(10, "23:00")),
    ("o3", "c3", "delivered", t(4, "08:00"), t(5, "09:00"), None, t(10, "18:00"), t(10, "00:00")),
    ("o4", "c4", "canceled", t(6, "08:00"), None, None, None, t(20, "00:00")),
    ("o5", "c5", "processing", t(7, "08:00"), t(2, "08:00"), None, None, t(20, "00:00")),
]
ITEMS = [
    ("o1", "1", "p1", "s1", t(2, "00:00"), "32.00", "1.00"),   # ratio 1/32 rounds half up
    ("o1", "3", "p2", "s1", t(2, "00:00"), "10.00", "2.50"),   # gap in the line numbers
    ("o2", "1", "p3", "s1", t(2, "00:00"), "0.00", "5.00"),    # zero price
    ("o3", "1", "p1", "s1", t(2, "00:00"), "1.005", "1.005"),  # three decimals
    ("o9", "1", "p1", "s1", t(2, "00:00"), "7.00", "1.00"),    # no such order
]
PAYMENTS = [
    ("o1", "1", "card", "3", "40.00"),
    ("o1", "2", "card", "1", "5.50"),
    ("o2", "1", "card", "1", "2.00"),
    ("o2", "2", "voucher", "1", "3.00"),
    ("o9", "1", "card", "6", "8.00"),
]
PRODUCTS = [
    ("p1", "livros", "10", "100", "1", "500", "10", "2", "3"),
    ("p2", "artes", "10", "100", "1", "500", "5", None, "2"),
    ("p3", "Livros", "10", "100", "1", "500", "1", "1", "1"),  # case differs from the lookup
]
CATEGORIES = [("livros", "books"), ("artes", " art ")]
CUSTOMERS = [
    ("c1", "u1", " 01001 ", " são paulo ", "sp"),
    ("c2", "u1", "01001", "santos", " sp"),
    ("c3", "u2", "20000", None, "rjx"),
    ("c4", "u3", "30000", "betim", "mg"),
    ("c5", "u3", "30000", "betim", "mg"),
]
SELLERS = [("s1", "01001", " santos ", "sp")]
GEOLOCATION = [
    ("01001", "-10.5", "-46.1", "a", "sp"),
    (" 01001 ", "-23.5", "-46.2", "b", "sp"),
    ("01001", None, "-46.3", "c", "sp"),
    ("20000", None, "-43.0", "d", "rj"),
]
REVIEWS = [
    ("r1", "o1", " 5 ", "  ", 'fine, "really"\nthanks', t(9, "00:00"), t(10, "12:00")),
]

TABLES = {
    "raw_orders": ORDERS,
    "raw_order_items": ITEMS,
    "raw_order_payments": PAYMENTS,
    "raw_products": PRODUCTS,
    "raw_category_names": CATEGORIES,
    "raw_customers": CUSTOMERS,
    "raw_sellers": SELLERS,
    "raw_geolocation": GEOLOCATION,
    "raw_order_reviews": REVIEWS,
}
