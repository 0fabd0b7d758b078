"""Corpus preparation for language-model training.

Scoring, deduplication, decontamination, redaction, extraction and mixing of
document tables.  Functions that run inside Python workers are shipped with
their code, so the workers need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
