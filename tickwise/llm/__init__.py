"""Preparing text corpora for language-model training: sharding, quality,
deduplication, decontamination, personal data, URL rules, web archives and packing."""

import sys

from pyspark import cloudpickle

# The functions that run in Python workers travel with their modules, so executors
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
