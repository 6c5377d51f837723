"""Built-in jobs that run against a data directory.

Every job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write output
take an optional ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Jobs
never modify the data directory. Where a job has a plain SQL equivalent, it is stored next to the job.
"""
