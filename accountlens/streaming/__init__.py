"""Structured Streaming jobs that process exports as they arrive.

Every job takes streaming DataFrames and a folder for its checkpoint and tables, and returns the running query.
With a trigger interval in ``every``, such as ``"1 minute"``, it runs until stopped; otherwise it stops after
processing all available data. Restarting with the same folder resumes from the checkpoint. No job uses a
watermark, so duplicate and late orders are handled the same way no matter how late they arrive.
"""
