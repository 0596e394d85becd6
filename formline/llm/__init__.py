"""Text corpus preparation for language-model training: filtering, mixing, tokenizing, archiving.

Documents are rows with an integer `doc_id` and a `text`. Throughout the package, null text is
treated as empty, texts are never truncated, and an empty input produces an empty result.
Operators select only the columns they need, so extra input columns never cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
