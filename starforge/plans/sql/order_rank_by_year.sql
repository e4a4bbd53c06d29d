SELECT order_id, CAST(year(order_date) AS INTEGER) AS year, total_amount,
       CAST(dense_rank() OVER (PARTITION BY year(order_date)
                               ORDER BY total_amount DESC NULLS LAST) AS INTEGER) AS order_value_rank_year
FROM order_feed
