"""Table-level jobs: each reads the stored tables below a root folder and returns
the report as a lazy DataFrame (signature ``(spark, root) -> DataFrame``)."""
