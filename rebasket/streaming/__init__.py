"""Incremental table updates from incoming files, using Structured Streaming.

No query uses a watermark, so late data is never dropped. Each micro-batch is committed under its batch ID, which
makes replays after a failure idempotent.
"""
