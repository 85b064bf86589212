"""Jobs of ``(spark, tables_dir)`` over the input tables, with reference SQL
(DuckDB dialect) beside them stating what each job returns."""
