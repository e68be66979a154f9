"""Structured Streaming versions of the landing, the monthly mart, dedup and the corrections merge.

Export files land in a drop folder, one file per landing; the streams read
that folder with Spark's file source, so each micro-batch takes whole files
and a landing's lines arrive together.  Every query keeps its progress in a
checkpoint folder on shared storage, so a stopped query restarts after the
last committed micro-batch and reprocesses nothing.
"""
