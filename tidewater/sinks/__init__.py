"""Sinks: payload builders (pure DataFrames) and bulk writers with injected clients.

Every writer first reduces its input to what the target needs (one row per
key for "last arrival wins" stores), then writes each partition in bulk with
a client created on the executor by a caller-supplied factory.  Credentials
and endpoints come from the caller.  Writes are idempotent: replaying a batch
leaves the target unchanged, so at-least-once delivery from a restarted
stream is safe.
"""
