"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing.

Each operator selects only the columns it needs, which avoids column name collisions, and returns
results keyed by id rather than the text itself. Null text is treated as empty, and text is never
truncated. No other subpackage depends on this one.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
