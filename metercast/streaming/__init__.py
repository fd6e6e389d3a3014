"""Structured Streaming jobs.

A ``start_...`` function attaches a job to any streaming DataFrame and returns the running query.
A ``stream_...`` function runs that job over the data available in a folder of input tables and
returns the table it maintains. Rerunning with the same output folder resumes from the checkpoint.
"""
