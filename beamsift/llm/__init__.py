"""Preparation of text corpora for training language models.

Filtering: ``quality_rules``, ``quality_classifier``, ``language_id`` and ``secret_scan``.
Deduplication: ``near_dedup``, ``suffix_dedup`` and ``substring_dedup``. Search: ``neighbours``.
Assembly: ``mixing`` and ``packing``. ``queries`` runs each on a directory of the standard tables.

Nothing else in the library imports this package. Its executor-side code is pickled by value,
so executors need NumPy and PyArrow installed but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
