"""Order-event analytics on Spark: decoding, hourly pane archives, orders table and reports.

Subpackages: ``functions`` (column expressions for the record and times),
``sources`` (tables and the message stream), ``operators`` (DataFrame
transforms), ``plans`` (named queries and batch jobs) and ``streaming``
(Structured Streaming jobs).
"""
