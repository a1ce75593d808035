"""Prepare text corpora for training language models.

Nothing else in the library imports this package. Its operators take documents as a DataFrame with
an integer ``doc_id`` column and a ``text`` column. Unless an operator documents otherwise:

- it returns one row per input row, so duplicate rows and ids are preserved;
- null text is treated as an empty string, and null ids are passed through;
- texts are never split, so task memory is proportional to the longest text;
- empty input produces empty output;
- other columns are ignored regardless of name, and filters return them unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
