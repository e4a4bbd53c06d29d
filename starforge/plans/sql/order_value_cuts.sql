WITH order_values AS (
  SELECT total_amount AS x FROM order_feed WHERE total_amount IS NOT NULL AND NOT isnan(total_amount)),
order_sorted AS (
  SELECT x, row_number() OVER (ORDER BY x) AS rn, count(*) OVER () AS n FROM order_values),
order_cuts AS (
  SELECT max(CASE WHEN rn = ceil(0.33 * n) THEN x END) AS q33,
         max(CASE WHEN rn = ceil(0.66 * n) THEN x END) AS q66 FROM order_sorted)
SELECT CAST(p AS DOUBLE) AS p, x AS cut
FROM (SELECT unnest([0.33, 0.66]) AS p) probs CROSS JOIN order_sorted
WHERE rn = ceil(p * n)
