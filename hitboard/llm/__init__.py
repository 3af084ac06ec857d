"""Text corpus preprocessing for language model training: filtering, deduplication, tokenization and packing.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented
otherwise, they all handle edge cases the same way:

- Null text is treated as an empty string, and long text is never truncated.
- A null ``doc_id`` is passed through. Rows with the same id but different text are distinct documents.
- Duplicate rows count once per occurrence, and each gets the same result.
- Other columns are never read, so their names cannot collide. Filters return them unchanged.
- An empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
