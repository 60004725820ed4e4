-- Runs of orders to the same zip per person, over the raw extracts as DuckDB views.
WITH placed AS (
  SELECT c.customer_unique_id, o.order_id, o.purchase_ts, c.customer_city AS city, c.customer_state AS state,
         CASE WHEN length(c.customer_zip) < 5 THEN lpad(c.customer_zip, 5, '0') ELSE c.customer_zip END AS zip
  FROM silver_orders AS o JOIN silver_customers AS c ON o.customer_id = c.customer_id
), runs AS (
  SELECT *, row_number() OVER person - row_number() OVER same_zip AS run
  FROM placed
  WINDOW person AS (PARTITION BY customer_unique_id ORDER BY purchase_ts, order_id),
         same_zip AS (PARTITION BY customer_unique_id, zip ORDER BY purchase_ts, order_id)
), periods AS (
  SELECT customer_unique_id, zip, first(city ORDER BY purchase_ts, order_id) AS city, first(state ORDER BY purchase_ts, order_id) AS state,
         count(*) AS orders, min((purchase_ts, order_id)) AS begun, min(purchase_ts) AS valid_from
  FROM runs GROUP BY customer_unique_id, zip, run
)
SELECT customer_unique_id, CAST(row_number() OVER w AS INTEGER) AS period_no, zip, city, state, orders, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM periods
WINDOW w AS (PARTITION BY customer_unique_id ORDER BY begun)
