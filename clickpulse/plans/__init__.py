"""The jobs. Each ``name(spark, folder, ...)`` reads the landing tables under ``folder`` and
returns its result as a DataFrame; window sizes, slides, N and lateness are keyword parameters
with the jobs' standard values as defaults. The DataFrame-level functions beside them take
already-loaded tables, for use inside larger pipelines."""
