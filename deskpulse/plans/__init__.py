"""Batch jobs, grouped by business area.

Each module has two layers. DataFrame transformations hold the business logic and are shared with the streaming jobs.
Functions whose first parameters are ``(spark, source)`` are jobs: they read the input tables in the ``source``
directory and return their result. Jobs that also take ``output`` persist tables there, or in a scratch directory if it
is omitted.
"""
