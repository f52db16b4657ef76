"""Structured Streaming jobs: watched folders, drift per arriving file, scoring and monitoring streams.

Every job keeps its progress in a checkpoint folder, so a stop and restart
resumes where it left off. Micro-batch outputs are written under
``batch_id=<n>`` folders that a replayed batch overwrites, so at-least-once
delivery of ``foreachBatch`` still yields each result once.
"""
