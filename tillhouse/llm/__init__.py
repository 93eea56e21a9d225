"""Corpus preparation for language model training: filtering, deduplication, mixing and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They process
each document in full and treat null text as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
