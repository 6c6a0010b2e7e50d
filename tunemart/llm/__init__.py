"""Text corpus preprocessing for language model training.

The operators filter, deduplicate, label, format and pack documents. They read the `doc_id` and
`text` columns and document any others they require. See README.md in this directory for usage.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
