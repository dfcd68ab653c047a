"""Corpus preprocessing for language models: filtering, deduplication, tokenisation and sharding.

Operators read only the input's ID and text columns, whose names are configurable, so other columns
cannot collide with internal ones. The output ID column is named ``doc_id``. IDs are integers, and
null text is treated as empty. Functions that filter documents preserve the input columns.

Each task processes about a megabyte of text at a time, or one whole document if that is larger.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed, only its dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
