"""Job entry points: each takes a session and a directory of landed raw tables and returns a result.

Jobs that depend on a threshold, window or weight also take ``settings``. Jobs that write output
take an ``output_dir``; if omitted, they write to a new directory under ``spark.checkpoint.dir``,
which exists for the lifetime of the application.
"""
