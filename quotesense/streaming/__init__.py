"""Structured Streaming jobs over the live feeds.

Every job here reads its feed as a stream, keeps state in Spark's state
store or in versioned snapshot tables written per micro-batch, and writes
to a sink with a checkpoint, so a restart resumes where it stopped.  The
``(spark, data_dir)`` job functions replay a stored table as the stream,
run until it is consumed (``availableNow``) and return what the sink holds.
"""
