"""Structured Streaming jobs.

Each job is a class that can be started on any stream with the expected schema. An accompanying
``(spark, data_dir, out_dir)`` function runs the job over all data currently in a table and
returns the result. Calling it again with the same ``out_dir`` resumes from the checkpoint and
reads only the files added since the previous run.
"""
