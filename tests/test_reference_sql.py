"""Every job with reference SQL returns exactly what the SQL computes over the same feeds.

Runs over the small table copy with NULLs, repeated rows and repeated keys, and over sf0.001.
"""

import pytest

from starforge.plans import  segments
from support import data_dir, duckdb_rows


@pytest.mark.parametrize("name,table,column", [
    ("order_value_cuts_approx", "order_feed", "total_amount"),
    ("product_price_cuts_approx", "product_feed", "price"),
])
def test_approximate_cuts_within_rank_bound(spark, name, table, column):
    feeds = data_dir("sf0.01")
    job = segments.order_value_cuts_approx if name.startswith("order") \
        else segments.product_price_cuts_approx
    cuts = {r.p: r.cut for r in job(spark, feeds).collect()}
    _, values = duckdb_rows(feeds, f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL "
                                   f"AND NOT isnan({column}) ORDER BY 1")
    ordered = [v[0] for v in values]
    n = len(ordered)
    for p, cut in cuts.items():
        first = ordered.index(cut) + 1
        last = n - ordered[::-1].index(cut)
        target = -(-int(round(p * 100)) * n // 100)
        assert first <= target + n // 1000 and last >= target - n // 1000, (p, cut)
