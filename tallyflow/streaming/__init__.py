"""Continuous jobs on Structured Streaming.

Every job keeps its source positions and state in a checkpoint folder, so a
stopped job restarts where it left off without counting anything twice.
Results are published from ``foreachBatch`` as files keyed by the batch id:
a replayed batch rewrites exactly what it wrote before.
"""
