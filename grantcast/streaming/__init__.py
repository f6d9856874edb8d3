"""Structured Streaming jobs.

Each run processes the available input and then stops. Rerunning with the same ``output_dir``
resumes from the checkpoint. All sinks are idempotent, so an interruption at any point causes no
data loss or duplicates. Arbitrarily late messages are accepted, so there are no watermarks.
"""
