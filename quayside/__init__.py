"""Customs-brokerage reporting on Apache Spark.

``functions`` builds column expressions, ``operators`` transforms DataFrames, ``sources`` handles I/O,
``plans`` contains the batch jobs, ``streaming`` the streaming jobs and ``models`` the ML models.
"""

__version__ = "0.1.0"
