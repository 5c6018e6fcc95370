"""Text corpus preprocessing for language model training.

Each operator takes a DataFrame with its documented input columns, usually `doc_id` and `text`. It
processes the full text of every row and returns an empty result for empty input. Handling of
nulls, duplicate rows and extra columns is documented per operator.

Nothing else in the library imports this subpackage, so it can be left out of an installation.
"""

import sys

from pyspark import cloudpickle

# Serialize the code with each task so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
