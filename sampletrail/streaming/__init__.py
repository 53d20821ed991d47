"""Incremental table updates from incoming files, using Structured Streaming.

Late data is always accepted, so there are no watermarks and streaming state would never expire. State is
therefore stored in the target tables rather than in executor memory. Each micro-batch appends partial
aggregates for the keys it affects. These are merged on read and periodically compacted in storage.
"""
