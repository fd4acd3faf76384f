"""Incrementally updated counts over streaming data.

Each ``start_*`` function starts a Structured Streaming query that stores its results and its checkpoint in one
folder. Restarting it on that folder resumes from the checkpoint, without data loss or double counting.
"""
