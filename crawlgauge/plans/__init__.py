"""Batch jobs.

A job is a function ``(spark, data_dir, **options)`` that returns its result as a DataFrame. See
:class:`crawlgauge.plans.study.Study` for the options common to all jobs.
"""
