"""Prepare text corpora for language-model training: cleaning, deduplication, mixing, packing.

Documents have the columns ``doc_id`` and ``text``; null text is treated as an empty string. Most
operators scan their input more than once, so pass them a materialized table.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
