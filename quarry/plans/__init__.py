"""The jobs, one module per family.  Each job function takes (spark, tables_root)."""
