"""File-based registry of retrained models that tracks which one is being served."""

from uuid import uuid4

from pyspark.sql import SparkSession
from cohortrisk.sources.files import Journal
