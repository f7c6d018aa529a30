"""Streaming jobs that incrementally update stored results from a feed's micro-batches.

Create a job with a state directory, pass it to ``feed.send_to``, and read ``job.result()``. A
second job created with the same directory sees the latest commit, so it can resume processing or
read results while the first is still running.
"""
