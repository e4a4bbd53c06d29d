WITH latest_orders AS (
  SELECT * EXCLUDE (pick) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, landing_file DESC,
      customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST,
      quantity DESC NULLS LAST, total_amount DESC NULLS LAST, sales_channel DESC NULLS LAST) AS pick
    FROM order_feed) WHERE pick = 1)
SELECT order_id, customer_id, product_id, order_date, quantity, total_amount, sales_channel,
       landing_file, landed_at FROM latest_orders
