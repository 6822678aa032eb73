"""The jobs: one function per job, each taking (spark, data_dir, ...) and returning a DataFrame."""
