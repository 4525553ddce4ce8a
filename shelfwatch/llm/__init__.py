"""Prepare text corpora for LLM training: filter, deduplicate, format, pack and shard."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
