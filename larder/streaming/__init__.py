"""Structured Streaming jobs that update warehouse tables as files land.

Results are independent of batch boundaries and arrival order, and a stopped job resumes from its
checkpoint without data loss or duplicates.
"""
