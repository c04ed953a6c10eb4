"""Ardoise: customer account ledgers for pharmacies, on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
table and file I/O, and ``plans`` and ``streaming`` the batch and streaming jobs built on them.
"""

__version__ = "0.1.0"
