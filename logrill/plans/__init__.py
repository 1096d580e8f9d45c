"""The assembled jobs, each a function of (spark, folder of tables)."""
