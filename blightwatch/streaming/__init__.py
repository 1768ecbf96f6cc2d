"""Incremental versions of the cleaning and rollup jobs, on Structured Streaming.

Each job reads a folder of feed files as a stream, in file order, and is restartable from its
checkpoint: a stop at any point neither loses nor repeats input.  No watermark is set, so late
rows (older event times than rows already seen) count like any other row.
"""
