"""Ingest, clean and report on municipal service requests with Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
