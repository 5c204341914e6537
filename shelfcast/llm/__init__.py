"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents, with an integer ``doc_id`` and a string ``text``, and
return it with result columns added. Existing columns are preserved unless a result column has
the same name, in which case they are overwritten. Empty input produces empty output.

Operators that materialize intermediate tables run eagerly and write those tables to the
directory set by ``spark.checkpoint.dir``.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
