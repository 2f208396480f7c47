"""Structured Streaming jobs.

Each job takes ``(spark, data_dir, output_dir)``, incrementally processes the new files in its input table,
and returns its result table. Rerunning with the same ``output_dir`` resumes from the checkpoint. Results do not
depend on micro-batch boundaries, which ``files_per_batch`` controls.
"""
