"""Predefined queries over a dataset directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

They run the library's operators and jobs with default settings. Job output is written to a new
directory under ``spark.checkpoint.dir``; call the job directly to choose the output path.
"""
