WITH latest_orders AS (
  SELECT * EXCLUDE (pick) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, landing_file DESC,
      customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST,
      quantity DESC NULLS LAST, total_amount DESC NULLS LAST, sales_channel DESC NULLS LAST) AS pick
    FROM order_feed) WHERE pick = 1),
bought AS (SELECT DISTINCT customer_id, product_id FROM latest_orders
           WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
everyone AS (SELECT count(DISTINCT customer_id) AS n FROM bought),
buyers AS (SELECT product_id, count(*) AS customers FROM bought GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS customers_both
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
  GROUP BY ALL)
SELECT product_a, product_b, x.customers AS customers_a, y.customers AS customers_b, customers_both,
       customers_both * n / (x.customers * y.customers) AS lift
FROM pairs JOIN everyone ON 200 * customers_both >= n
JOIN buyers x ON x.product_id = product_a JOIN buyers y ON y.product_id = product_b
