"""Column-level helpers built only from pyspark.sql.functions (they stay in codegen)."""
