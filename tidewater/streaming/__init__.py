"""Structured Streaming forms of the library's jobs.

Stateless jobs (parsing, routing, documents) need no special form: the same
DataFrame functions apply to a streaming DataFrame.  Keyed running jobs carry a row or two
per key from batch to batch (see ``carried``) or keep their state with
``transformWithStateInPandas`` (see ``processors``); window jobs use watermarks
and append mode; sinks run per micro-batch through
``foreachBatch`` and are idempotent per batch id, so a restart that replays a
batch leaves the output unchanged.

A keyed processor sees one key's rows of one micro-batch together, sorted by
arrival; bound the micro-batch with the source's trigger size
(``maxFilesPerTrigger``, ``maxOffsetsPerTrigger``) so that a hot key's share
of a batch fits a task.  The state itself is a few numbers per key and lives in
RocksDB.  Jobs with carried rows split a hot key and need no such bound.
"""
