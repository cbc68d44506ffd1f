"""Operators that turn a web crawl into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Each operator reads only the columns it
specifies, so other column names are unrestricted, and returns a narrow result DataFrame.
:func:`floorsmith.llm.selection.select_documents` applies these results to the source documents.

Nothing else in floorsmith depends on this package. Its code is pickled by value and shipped with
each task, so it does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
