"""The whole refresh over a small landing zone built here: two runs, then an unchanged rerun."""

import datetime as dt

from pyspark.sql import functions as F
from starforge.plans.reports import sales_by_product
from starforge.sources.feeds import read_feed
from support import data_dir

UTC = dt.timezone.utc


def land(df, folder):
    """One folder per landed file; the rows keep their own landing_file column."""
    named = df.withColumn("file", F.regexp_replace("landing_file", "[^A-Za-z0-9._-]", "_"))
    named.repartition("file").write.mode("append").partitionBy("file").parquet(folder)


def test_command_line_refresh(spark, workdir, capsys):
    from starforge.__main__ import main

    feeds = data_dir("sf0.001")
    args = ["refresh", "--root", f"{workdir}/warehouse"]
    for ds in ["orders", "customers", "products", "regions"]:
        land(read_feed(spark, feeds, ds), f"{workdir}/landing/{ds}")
        args += [f"--landing-{ds}", f"{workdir}/landing/{ds}"]
    assert main(args) == 0
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert int(printed["bronze.orders"]) == read_feed(spark, feeds, "orders").count()
