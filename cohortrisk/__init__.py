"""Heart-screening analytics on Apache Spark.

Cleans examination records, reports disease rates, fits and evaluates risk models, and scores
submitted forms, in batch or streaming mode.
"""

__version__ = "0.1.0"
