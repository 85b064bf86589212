"""wordloom: text-frequency analytics on Spark.

Tokenizer profiles, word counts, rankings, corpus statistics, file and table
sources and sinks, user-code operators and streaming jobs, all as lazy
DataFrame transformations that Catalyst plans and Spark runs at scale.

Functions of this package that run on executors (Pandas UDFs, mapInPandas
and applyInPandas steps) are pickled by value, so executors need pandas and
pyarrow but not this package on their path.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
