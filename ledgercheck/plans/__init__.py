"""Job definitions. Each job opens its source tables, applies operators and returns the result.

Every job is a function of ``(spark, source)``, where ``source`` is a directory of Parquet tables
or any ``Tables``. Jobs that persist tables also take ``output``, the result store location, and
return rows read back from that store. Dates and thresholds are keyword arguments.
"""
