"""Structured Streaming jobs over the request and change logs.

Each job is a function from a streaming DataFrame (and fixed snapshots) to a streaming
DataFrame or a started query. Progress lives in a checkpoint folder, so a stopped query
restarts where its last committed micro-batch ended; file sinks and the versioned table
store make every micro-batch's output exactly-once.
"""
