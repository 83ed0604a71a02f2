"""Structured Streaming jobs over the message topics, the detection feed and raw feed files.

Every job runs with a checkpoint per consumer and ``availableNow`` triggers: one run drains the
whole backlog, a rerun with no new input adds nothing, and a restart resumes where the
checkpoint stopped.  Append outputs use the Parquet file sink (exactly once through its commit
log); keyed outputs are upserted per micro-batch into versioned tables.
"""
