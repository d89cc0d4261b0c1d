"""Continuous versions of the jobs, built on Structured Streaming.

Streams read a log (a Kafka topic, or an archive folder that grows by
files), apply the same operators as the batch jobs, and write through
``foreachBatch`` with a checkpoint per output.  Anything a restart must not
recompute (a resolved start position, a fixed "now", the remainder of an
incomplete count window) is saved beside the checkpoint.
"""
