"""Detect abusive language in large tables of user-generated text with PySpark.

The package is layered, and each layer depends only on those listed before it:

``functions``  column expressions
``sources``    reading tables and raw files, writing results
``operators``  DataFrame transformations and fitted models
``streaming``  Structured Streaming jobs that update results incrementally
``plans``      end-to-end jobs over a folder of tables
"""

__version__ = "0.1.0"
