"""Gap detection and per-second downsampling of recorder time series on Spark.

The library is a set of DataFrame -> DataFrame operators (``tidemark.operators``),
column helpers (``tidemark.functions``), readers and writers for the recorder
tree and the jobs' own output (``tidemark.sources``), end-to-end jobs and reports
over a folder of standard tables (``tidemark.plans``) and Structured Streaming
jobs (``tidemark.streaming``).
"""

SIGNALS = tuple(f"var{i}" for i in range(10))
"""The ten signal columns of a recorder file, as the shipped settings list them."""
