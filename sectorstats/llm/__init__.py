"""Text preprocessing for language model training: extraction, filtering, deduplication, mixing and packing.

Every module except ``batches`` defines one operator that works on any DataFrame, followed by a job that applies it to
an input directory. Jobs write their results under ``output_dir`` when it is set and never overwrite existing output.
Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle Python worker code by value so the package doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
