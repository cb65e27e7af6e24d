"""feedlens: typed ingest and reports over delimited text feeds, on Spark.

Line tables (``line_id``, ``line``) are split, validated and typed with
built-in Spark expressions; malformed lines go to a quarantine; reports are
plain DataFrame plans (aggregations, lookups, top-k, windows) that Catalyst
optimises and that run unchanged from a laptop to a cluster.
"""
