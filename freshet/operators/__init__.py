"""Generic DataFrame operations not built into Spark, with no flood or weather domain logic."""
