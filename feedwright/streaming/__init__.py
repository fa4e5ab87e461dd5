"""Structured Streaming jobs that update tables as feed files arrive.

A job is a function ``(stream, feeds, warehouse) -> DataStreamWriter``; ``runtime`` starts it. Every
sink is either Spark's transactional file sink or an idempotent upsert, so a micro-batch can be
retried after a failure without changing the result.
"""
