"""Named jobs and reports. Each takes a session and the landing directory and returns a DataFrame.

Most also take a ``state_dir``, where jobs store their tables and reports read the comment table.
Without one, jobs write to a new directory under ``spark.checkpoint.dir``, and reports analyse the
landed comments on read.
"""
