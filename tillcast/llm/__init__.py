"""Text corpus preprocessing for language model training.

Document operators follow the conventions of :class:`tillcast.llm.corpus.Corpus`. Code that runs
inside tasks is pickled by value, so executors need this package's dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
