"""End-to-end jobs and reports.

Every report function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
standard tables as ``<name>.parquet``: ``signal_samples``, ``source_files``,
``gap_reports``, ``second_means``, ``gap_settings`` and ``downsample_settings``.
"""
