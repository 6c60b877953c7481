"""Measure how a topic is covered across web crawls, with Apache Spark."""

import sys

from pyspark import cloudpickle

from crawlgauge.session import build_session
from crawlgauge.topic import UK_COVID_NEWS, Topic

# Pickle the few functions that run in Python workers by value, so executors don't need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["UK_COVID_NEWS", "Topic", "build_session"]
