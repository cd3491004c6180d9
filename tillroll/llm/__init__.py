"""Operators that turn a text corpus into training data for language models.

Operators take DataFrames with `doc_id` and `text` columns and follow these rules unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Duplicate rows are each processed, and empty input produces an empty result with the usual schema.
- Operators that add columns preserve the input columns, overwriting any with the same name as an added column.

Task code is pickled by value and shipped with the job, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
