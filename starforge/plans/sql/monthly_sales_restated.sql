WITH reports AS (
  SELECT unnest(generate_series(DATE '2019-02-01', DATE '2026-07-01', INTERVAL 1 MONTH)) AS as_of),
known AS (
  SELECT * FROM (
    SELECT r.as_of, o.*, row_number() OVER (PARTITION BY r.as_of, order_id
      ORDER BY landed_at DESC, landing_file DESC, customer_id DESC NULLS LAST,
      product_id DESC NULLS LAST, order_date DESC NULLS LAST, quantity DESC NULLS LAST,
      total_amount DESC NULLS LAST, sales_channel DESC NULLS LAST) AS pick
    FROM reports r JOIN order_feed o ON o.landed_at < CAST(r.as_of AS TIMESTAMPTZ)) WHERE pick = 1)
SELECT CAST(as_of AS DATE) AS as_of, CAST(date_trunc('month', order_date) AS DATE) AS month,
       count(*) AS orders,
       round(sum(CASE WHEN NOT isnan(total_amount) THEN total_amount END), 2) AS sales
FROM known GROUP BY ALL
