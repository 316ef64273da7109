"""Structured Streaming jobs: routing, archiving, notification and monitors.

Each job reads a stream, writes to a sink with a checkpoint and, when run
with an ``availableNow`` trigger, processes what is there and stops.  A
restart from the same checkpoint resumes where the last committed batch
ended, so nothing is added twice or skipped.
"""
