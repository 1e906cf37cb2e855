"""Text corpus preprocessing for language-model training.

Document operators take a DataFrame with an integer ``doc_id`` and a string ``text``. ``with_*``
operators add columns to every row, replacing input columns with the same names. ``drop_*``
operators filter rows without modifying them. All others read only the columns they specify.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
