"""Batch jobs. Each takes DataFrames and an output path, then reads back and returns its output.

Jobs are safe to interrupt and rerun because each output is updated atomically.
"""
