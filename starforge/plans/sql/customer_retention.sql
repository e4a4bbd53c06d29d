WITH latest_orders AS (
  SELECT * EXCLUDE (pick) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, landing_file DESC,
      customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST,
      quantity DESC NULLS LAST, total_amount DESC NULLS LAST, sales_channel DESC NULLS LAST) AS pick
    FROM order_feed) WHERE pick = 1),
dated AS (
  SELECT customer_id, date_trunc('month', order_date) AS month, CASE WHEN NOT isnan(total_amount) THEN total_amount END AS amount,
         min(date_trunc('month', order_date)) OVER (PARTITION BY customer_id) AS cohort
  FROM latest_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
sizes AS (SELECT cohort, count(DISTINCT customer_id) AS cohort_customers FROM dated GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort_month,
       CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, cohort_customers,
       count(DISTINCT customer_id) AS customers, count(*) AS orders, round(sum(amount), 2) AS sales
FROM dated JOIN sizes USING (cohort) GROUP BY cohort, month, cohort_customers
