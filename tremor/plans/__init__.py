"""Named jobs over a folder of tables; each takes ``(spark, tables_dir)`` plus
keyword parameters with the dashboard's defaults."""
