"""clusterscope: k-means banding, clustering and anomaly scoring on Spark.

Every public function takes and returns Spark DataFrames (or a SparkSession and
paths) and is built from Spark SQL expressions, so the work is planned by
Catalyst and runs distributed.  Only small, size-checked things ever reach the
Spark driver: one-row statistics and the k centres of a model.
"""

__version__ = "0.1.0"
