WITH order_values AS (
  SELECT total_amount AS x FROM order_feed WHERE total_amount IS NOT NULL AND NOT isnan(total_amount)),
order_sorted AS (
  SELECT x, row_number() OVER (ORDER BY x) AS rn, count(*) OVER () AS n FROM order_values),
order_cuts AS (
  SELECT max(CASE WHEN rn = ceil(0.33 * n) THEN x END) AS q33,
         max(CASE WHEN rn = ceil(0.66 * n) THEN x END) AS q66 FROM order_sorted),
silver_orders AS (
  SELECT o.order_id, o.customer_id, o.product_id, o.order_date, o.quantity, o.total_amount,
         o.sales_channel, o.landing_file, o.landed_at,
         CASE WHEN o.quantity IS NULL OR o.quantity = 0 OR o.total_amount IS NULL THEN NULL
              ELSE CASE WHEN o.total_amount / o.quantity IS NULL THEN NULL WHEN isnan(o.total_amount / o.quantity) OR isinf(o.total_amount / o.quantity) THEN o.total_amount / o.quantity ELSE round((o.total_amount / o.quantity)::VARCHAR::DECIMAL(38,18), 2)::DOUBLE END END AS unit_price,
         CAST(year(o.order_date) AS INTEGER) AS year,
         CAST(month(o.order_date) AS INTEGER) AS month,
         CAST(quarter(o.order_date) AS INTEGER) AS quarter,
         strftime(o.order_date, '%b') AS month_name,
         CASE WHEN o.total_amount < c.q33 THEN 'Low'
              WHEN o.total_amount < c.q66 THEN 'Medium' ELSE 'High' END AS order_category
  FROM order_feed o CROSS JOIN order_cuts c)
SELECT order_id, total_amount, order_category FROM silver_orders
