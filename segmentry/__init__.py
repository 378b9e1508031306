"""segmentry: audience analytics for mobile-device activity data on Spark.

The library builds device segments (carrier users, gamers, city visitors,
predicted churners, ...), attaches an attribute to each member (app
category, age band, handset, carrier, place) and reports exact distinct
reach per value, ranked, for every segment and period in one Spark plan.

Sub-packages:

- ``sources``   declared schemas, snapshot scans and sinks
- ``functions`` column expressions shared by the operators
- ``operators`` lazy DataFrame -> DataFrame building blocks
- ``plans``     the named jobs, each a function of (spark, root)
- ``streaming`` incremental versions of the daily reports
"""

__version__ = "0.1.0"
