"""dnsrare: DNS anomaly scoring on Spark.

Every DNS record is reduced to a discrete word, every client to a document,
and a topic model fitted with EM learns how likely each client is to produce
each word.  Records with the lowest probability are the most suspicious.

The package is a set of DataFrame-to-DataFrame jobs:

* ``functions``  column expressions (numbers, domain features, bins, logs)
* ``sources``    readers for DNS JSON, capture exports, feedback, top domains
* ``operators``  validation, features, quantiles, words, corpus, EM, scoring
* ``plans``      the model object and whole analyses built from operators
* ``sinks``      CSV, JSON quarantine and score write-back
* ``streaming``  Structured Streaming forms of flattening, counting, scoring
* ``jobs``       one function per named job, taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers that run
    vectorized steps do not need the package installed."""
    import sys

    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, AttributeError, ValueError):
        pass


_ship_by_value()
