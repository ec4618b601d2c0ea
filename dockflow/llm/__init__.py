"""Operators that turn raw documents into language-model training data."""

import sys

from pyspark import cloudpickle

# Functions of this package travel inside the jobs that use them, so executors
# need numpy, pyarrow and tokenizers, but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
