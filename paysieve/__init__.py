"""Fraud classification of card payments on Apache Spark.

``sources`` reads and publishes tables, ``functions`` provides column expressions, ``operators`` provides
DataFrame transformations, ``models`` trains and applies classifiers, ``streaming`` updates tables
incrementally, and ``plans`` composes them into jobs that run on a folder of tables.
"""

__version__ = "0.2.0"
