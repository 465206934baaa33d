"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Its operators share three conventions:

- Null text is treated as an empty string, and text is never truncated.
- An operator that adds columns overwrites input columns with the same names and passes the rest through.
- An operator that returns a new table reads only its documented input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
