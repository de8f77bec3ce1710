"""Corpus preparation for LLM training: filtering, deduplication, mixing and sequence packing."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
