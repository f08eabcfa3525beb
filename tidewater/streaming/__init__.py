"""Structured Streaming loads: incremental file ingest, raw-event landing and event promotion.

Each load keeps its progress in a checkpoint folder next to the table it
writes, so a stopped or failed run restarts where it left off without loss
or repeats. ``trigger(availableNow=True)`` processes what has arrived and
stops, which turns a stream into a restartable incremental batch load.
"""
