WITH per_version AS (
  SELECT order_id, customer_id, product_id, order_date, quantity, total_amount,
         count(*) AS n, min(landed_at) AS f, max(landed_at) AS l
  FROM order_feed GROUP BY ALL)
SELECT order_id, count(*) AS versions, CAST(sum(n) AS BIGINT) AS arrivals,
       min(f) AS first_landed_at, max(l) AS last_landed_at
FROM per_version GROUP BY order_id HAVING count(*) >= 2
