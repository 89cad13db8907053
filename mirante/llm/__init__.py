"""Operators that prepare a text corpus for language model training.

Nothing else in the library depends on this package. Each operator's docstring states how it handles nulls, empty
texts and duplicate rows. All operators process texts without truncation, return empty output for empty input and
ignore columns they do not need. Those that pass input columns through overwrite any that share a name with their
output columns.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
