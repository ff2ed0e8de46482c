"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Its operators share these conventions:

* Documents have an integer ``doc_id`` and a ``text`` column. Null text is treated as empty.
* A word is a run of characters other than the six ASCII whitespace characters.
* Annotation operators preserve all input rows and columns. An output column overwrites an input
  column of the same name; no other column names are reserved.
* Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only requires
  rerunning that executor's tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
