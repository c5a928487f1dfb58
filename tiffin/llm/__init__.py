"""Text corpus preparation for language-model training: filtering, deduplication, mixing and sharding.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise:

- other columns pass through, and an output column overwrites any input column of the same name;
- null text is treated as an empty string, and long texts are never truncated;
- duplicate rows produce duplicate results, and empty input produces an empty result with the usual schema.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and pyarrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
