"""Intermediate steps of the refresh, name audit and page pipelines, as full-dataset queries.

Use these to trace an unexpected published value back to its input rows.
"""
