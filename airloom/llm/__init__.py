"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``; web pages have ``page_id``, ``url``
and ``html``. Every operator follows these conventions and documents any additional edge cases:

- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Extra columns are never read, regardless of their names. Reports omit them, and the ``drop_*``
  filters pass them through unchanged.
- Rows with the same ID are assumed to be duplicates.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only the third-party dependencies. Functions
# that run on executors must therefore use only this package and ``airloom.task_files``.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
