"""Structured Streaming jobs: the detection pipeline and its companions on landed streams.

Every job reads its source with `readStream` and an explicit schema, keeps its
progress in a checkpoint folder, and writes results either through a file sink
(exactly once by the sink's own log) or through `foreachBatch` into folders
keyed by micro-batch ID, overwritten on a retry so a restart never duplicates.
"""
