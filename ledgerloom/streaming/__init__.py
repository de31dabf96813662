"""Structured Streaming ingestion of daily transaction files and the campaign change feed.

Every stream reads new files only, keeps its progress in a checkpoint folder so
that a restart resumes after the last committed batch, and runs with
``trigger(availableNow=True)``: process what has arrived, then stop.
"""
