"""Structured Streaming jobs.

Each job takes streaming DataFrames and a lake, processes all available input, and stops.
Rerunning it on the same lake resumes from the checkpoint with exactly-once semantics.
"""
