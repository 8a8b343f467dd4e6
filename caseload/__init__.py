"""Spark jobs that load a service directory and prepare, profile and cluster a treatment registry."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that task functions ship with the job and executors don't need it installed.
# Aliases defined with a ``type`` statement can't be pickled this way, so the package uses plain assignments.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
