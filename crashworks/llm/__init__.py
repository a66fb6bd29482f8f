"""Operators that turn raw text into training data for language models.

All operators follow these conventions:

- They read only the specified columns, so other columns may have any name.
- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- If an operator has a ``keep`` argument, its result contains those input columns followed by its output columns.
  A passthrough column is dropped if an output column has the same name.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
