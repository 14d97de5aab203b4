"""Structured Streaming jobs: live dashboard panels, the visit counter and
request-log ingestion.  Each query keeps its progress in a checkpoint folder
and writes through ``foreachBatch`` into per-batch partitions, so a batch
replayed after a restart overwrites its own output instead of adding to it."""
