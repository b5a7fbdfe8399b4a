"""Operators for preparing language-model training data, and their jobs over a folder of tables.

Python functions that run inside tasks are pickled by value, so workers need no installed package.
"""

import sys

from loadcast.session import ship_by_value

ship_by_value(sys.modules[__name__])
