"""Streaming jobs that apply the batch jobs' logic to each micro-batch.

Each job stores its checkpoint under ``output`` and resumes from it on restart. Late data is never dropped, so there
are no watermarks. By default, a job processes all available data, stops and returns its main table. Given a `Trigger`
with an interval, it runs until stopped.
"""
