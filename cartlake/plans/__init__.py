"""The shop's batch jobs, grouped by domain. `@job` functions take `(spark, data_dir)`."""
