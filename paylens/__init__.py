"""paylens: payments analytics on Spark.

Cleans landed marketplace payments, orders and customers, converts amounts
from BRL to CLP with a rate read from landed exchange-rate responses, and
publishes revenue reports by state and payment method, a state-by-method
matrix and a critical-orders report, as CSV folders and queryable tables.

Every operator is a function over Spark DataFrames built from Spark SQL
built-ins, so the same plan runs on a laptop or a cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
