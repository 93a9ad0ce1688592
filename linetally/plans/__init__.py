"""Jobs over the stored tables, each a function of ``(spark, tables_dir)``."""
