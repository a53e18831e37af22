"""Ingest raw CSV files, handling header drift and malformed lines.

The input is always a table of ``file_path``, ``line_no`` and ``line_text``, so files of any size
are distributed across tasks. Each path starts with the name of the file's source table.
"""
