"""Structured Streaming jobs: validation, alerts, curation, and the whole chain.

``jobs`` defines the streaming queries; ``sinks`` the idempotent per-batch
table sink and the JDBC sink; ``runs`` bounded runs over stored topics (land
the topic as a file topic, run the jobs to completion, read the outputs back).
"""
