"""souk: a PySpark warehouse for marketplace order data.

Raw extracts of orders, order lines, payments, customers, sellers, products,
category translations, reviews and zip coordinates are landed as text
(bronze), typed, cleaned and repaired (silver), published as a star schema
with key checks (gold) and summarised in KPI marts.  Every table is a plain
DataFrame transformation built from Spark's own functions, so the same code
runs on a laptop session or a large cluster.
"""

from souk.session import DEFAULT_RUN_TS, configure

__all__ = ["DEFAULT_RUN_TS", "configure"]
