"""clickpulse: shop clickstream and delivery-telemetry analytics on Spark.

The package turns raw event-topic messages into typed, catalog-enriched
events, produces batch and live traffic reports, keeps running KPIs over the
event store, and analyses the delivery pipeline's own telemetry (rates,
delay percentiles, consumer lag, an SLA risk score, scaling recommendations
and replica cost).

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so the same code serves batch and, where Spark
allows it, Structured Streaming.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Ship the package's functions to Python workers by value, so executors do
# not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
