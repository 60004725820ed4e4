-- Expected result of the category_translation_gaps job, over the raw extracts as DuckDB views.
SELECT g.category_name, g.product_count, g.item_lines,
       coalesce(lower(trim(g.category_name)) IN (SELECT lower(trim(product_category_name)) FROM raw_category_names), false) AS near_match
FROM (SELECT p.product_category_name AS category_name, count(*) AS product_count,
             CAST(coalesce(sum(l.n), 0) AS BIGINT) AS item_lines
      FROM raw_products AS p
      LEFT JOIN (SELECT product_id, count(*) AS n FROM raw_order_items GROUP BY product_id) AS l ON p.product_id = l.product_id
      WHERE NOT EXISTS (SELECT 1 FROM raw_category_names AS c WHERE c.product_category_name = p.product_category_name)
      GROUP BY p.product_category_name) AS g
