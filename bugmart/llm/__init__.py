"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with ``doc_id`` and ``text`` and reads no other columns unless
documented, so extra columns never collide with its internal ones. Null text is treated as an empty
string, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
