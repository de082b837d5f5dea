"""Structured Streaming jobs that keep stored tables up to date.

Points can arrive months late, so no job uses a watermark and late data is never dropped.
"""
