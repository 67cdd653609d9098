"""reelrank: a collaborative-filtering recommender built on Spark.

It cleans item catalogs and ratings exported as text, trains non-negative
matrix-factorization models with MLlib, stores item vectors as tables,
answers title searches, keeps users' favorite lists current from a batch or
stream of edits, and produces top-N recommendations for all users at once.
All work runs as DataFrame plans on the cluster; nothing is collected to the
driver.
"""

import sys

from pyspark import cloudpickle

# Python functions handed to Spark (mapInArrow, foreachBatch) are shipped by
# value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
