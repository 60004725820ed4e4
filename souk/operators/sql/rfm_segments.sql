-- Expected result of the rfm_segments job, over the raw extracts as DuckDB views.
SELECT customer_unique_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm
FROM (SELECT *,
             CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / count(*) OVER ()) AS INTEGER) AS r_score,
             CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency ASC) - 1) / count(*) OVER ()) AS INTEGER) AS f_score,
             CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary ASC) - 1) / count(*) OVER ()) AS INTEGER) AS m_score
      FROM (SELECT c.customer_unique_id,
                   CAST(date_diff('day', max(CAST(o.purchase_ts AS DATE)),
                        (SELECT max(CAST(purchase_ts AS DATE)) FROM silver_orders)) AS INTEGER) AS recency_days,
                   count(*) AS frequency,
                   CAST(coalesce(sum(p.paid), 0) AS DECIMAL(30,2)) AS monetary
            FROM silver_orders AS o JOIN silver_customers AS c ON o.customer_id = c.customer_id
            LEFT JOIN order_payments_sum AS p ON o.order_id = p.order_id
            GROUP BY c.customer_unique_id) AS pp) AS s
