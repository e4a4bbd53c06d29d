WITH price_values AS (
  SELECT price AS x FROM product_feed WHERE price IS NOT NULL AND NOT isnan(price)),
price_sorted AS (
  SELECT x, row_number() OVER (ORDER BY x) AS rn, count(*) OVER () AS n FROM price_values)
SELECT CAST(p AS DOUBLE) AS p, x AS cut
FROM (SELECT unnest([0.33, 0.66, 0.75]) AS p) probs CROSS JOIN price_sorted
WHERE rn = ceil(p * n)
