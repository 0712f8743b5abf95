"""Load, validate and analyse flight on-time records with Apache Spark."""

__version__ = "0.2.0"
