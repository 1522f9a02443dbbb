"""Streaming jobs.

Each job processes all available data, stops, and returns the table it maintains. Rerunning it with the same
``out_dir`` resumes from its checkpoint without losing or duplicating rows.
"""
