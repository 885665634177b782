"""Text preprocessing for language model training: scoring, filtering, deduplication, archiving and packing.

Operators take a DataFrame with `doc_id` and `text`. Unless documented otherwise, an operator returns one row per
input row, including duplicate rows and null IDs; treats null text as empty; processes texts of any length without
truncation; ignores other columns regardless of their names; and returns an empty result for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship this code with each task. Executors need NumPy, PyArrow, etc., but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
