"""Jobs that prepare text and vectors for training language models.

Finding personal data and secrets, licence notices, languages and near copies;
scoring, encoding and packing text; and searching vectors. Each module holds an
operator with a general interface and the job that applies it to the tables of
a folder.

Functions that run inside tasks are shipped by value, so executors need not
have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
