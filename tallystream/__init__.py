"""tallystream: click-stream and line-stream analytics on Spark DataFrames.

Parses ad-click logs, replays the blacklist feedback loop, keeps daily counters by user
and by area and city, reports per-minute ad trends, and counts words per batch and per
sliding window, both over historical tables and as Structured Streaming jobs.
"""
