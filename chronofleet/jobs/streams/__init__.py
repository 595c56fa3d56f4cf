"""Restartable streaming jobs over the action and status tables.

Each job stores its checkpoints and tables under ``out`` and resumes from there without data loss
or duplicates. ``feed`` sets the out-of-order tolerance and whether the input is bounded.
"""
