"""Operators for preparing LLM training data. The rest of tablemill does not import them.

A documents DataFrame has a bigint `doc_id` and a string `text`. Unless documented otherwise, an
operator returns every input row with its result columns added. A result column replaces an input
column of the same name; all other columns pass through, regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle the helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
