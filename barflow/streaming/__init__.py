"""Structured Streaming jobs that ingest landing files.

``stores`` and ``rollups`` must process every row, even if it arrives years late or out of order, so they use no
watermarks. They keep state in workspace tables and resolve conflicts by sequence number rather than arrival order.
``closed_days`` makes the opposite trade-off: it enforces a lateness cutoff, and its results are final. All jobs are
idempotent: batch boundaries, duplicates and replays after a restart do not affect the results.
"""
