"""Structured Streaming jobs.

By default a job processes all available input, updates its tables and returns. Rerunning it with
the same output folder resumes from its checkpoint. See `StreamOptions` for running continuously.
Results are independent of arrival order, micro-batch boundaries and restarts.
"""
