"""Structured Streaming jobs that update tables as files arrive.

Events can arrive weeks late and must not be dropped, so there are no watermarks and Spark's state
store would grow unbounded. Aggregates are stored in tables instead, and each micro-batch is applied
exactly once.
"""
