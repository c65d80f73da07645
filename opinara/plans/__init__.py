"""The jobs: reports, publishing, analytics, guarded writes, ingestion, survey
families, the SQL surface, incremental summaries and the sentiment model. Each job is
a function of DataFrames plus a ``*_job(spark, tables_dir)`` entry point."""
