"""starforge: build an analytics-ready retail star schema from raw landing files with Spark.

Layers:
  * sources    -- feed readers, the Parquet table store (overwrite / append / upsert) and
                  small Hadoop-filesystem helpers.
  * functions  -- column expressions (casing, e-mail domain, unit price, discount, calendar).
  * operators  -- DataFrame -> DataFrame building blocks: quality rules, dedupe, exact and
                  approximate quantiles, skew-aware dense ranking, surrogate keys, Type 1 merge,
                  Type 2 history and point-in-time joins.
  * streaming  -- exactly-once file ingestion with schema evolution and rescue, quality-checked
                  staging streams and streaming Type 2 change application.
  * plans      -- the warehouse jobs themselves (silver, gold, reports, profiling, refresh).
"""

__version__ = "0.1.0"
