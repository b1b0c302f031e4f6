"""Continuously maintained marts and run log (Structured Streaming).

Every micro-batch hands its rows to a sink that writes them as the batch's own
slice of a change log (``batch_id=N``), replacing that slice if the batch runs
again after a restart; the current table is computed from the log.  With the
query's checkpoint this gives an exactly-once effect: a batch that was cut
short is replayed with the same id and the same rows.
"""
