"""Batch jobs.

Each job takes a SparkSession and an input directory, and returns its result as a DataFrame. Jobs
that write tables also take `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Jobs that analyse the model take `model_dir`, the output directory of a job
that published one; if it is omitted, they fit the model on `ratings` with the default penalties.

Each module has a companion `<module>_sql` that computes the same results in plain DuckDB SQL. The
tests compare the jobs against this independent reference implementation.
"""
