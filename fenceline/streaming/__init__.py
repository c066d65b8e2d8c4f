"""Structured Streaming jobs that update tables, reports and alerts as logs arrive.

No job uses a watermark, because files can arrive days late and their records must still be counted.
Results are therefore independent of arrival order, batch boundaries and restarts.
"""
