"""Prepares text for training language models: filtering, deduplication, formatting, packing and sharding.

Document operators take a DataFrame with ``doc_id`` and ``text`` and handle edge cases consistently: null text
is treated as empty, rows with a null id are dropped, and duplicate ids resolve to the row with the
lexicographically greatest text. Other columns may have any name. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
