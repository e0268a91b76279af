"""Structured Streaming jobs that watch folders for new files.

Each job stores its checkpoint and results in one output folder, and the two must be kept together.
When restarted on the same folders, a job resumes from its checkpoint with exactly-once semantics.
Late data is always accepted, so there are no watermarks.
"""
