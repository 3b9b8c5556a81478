"""Batch OCR of receipt photos and matching against booked expenses."""

import sys

from pyspark import cloudpickle

# Pickle the recogniser by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
