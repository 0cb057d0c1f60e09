"""Structured Streaming jobs.

Each job stores its output and checkpoint under one location. Restarting with the same location
resumes the job without losing or duplicating rows. Late data is never dropped by a watermark.
"""
