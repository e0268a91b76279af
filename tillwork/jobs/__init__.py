"""Batch jobs. Each writes named subfolders of an output folder and returns its main result."""
