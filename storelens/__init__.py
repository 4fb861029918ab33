"""storelens: Spark DataFrame analytics for an online shop's clickstream and orders,
a survey ETL pipeline, and reports over retail, media, company, title, track and
inventory tables.

Every public analysis is a lazy ``DataFrame -> DataFrame`` function built from
Spark's own operators; nothing is collected to the driver.
"""

__version__ = "0.1.0"
