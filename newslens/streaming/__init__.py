"""Structured Streaming versions of the incremental jobs.

Sources are file streams with declared schemas.  Sinks are tables partitioned by
micro-batch id and written with dynamic partition overwrite from
``foreachBatch``: when a query restarts and replays a batch, the batch rewrites
only its own partition, so every batch lands exactly once.  Progress lives in
the query's checkpoint folder, so a stopped query resumes where it left off.
"""
