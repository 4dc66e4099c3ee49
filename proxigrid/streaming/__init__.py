"""Structured Streaming versions of the jobs: ingest, live detection, live follow, sessions.

Every query takes its checkpoint folder as an argument; restarting from the
checkpoint resumes where the last committed micro-batch ended, and file sinks
commit each batch exactly once.
"""
