"""roomsense: indoor air-quality sensor analytics on Spark.

The package turns raw readings of CO2 "traffic light" sensors into clean per-room
time series, quality reports, outlier flags, model features and temperature
forecasts.  Every step is a plain ``DataFrame -> DataFrame`` (or ``Column ->
Column``) function so that jobs compose with ``DataFrame.transform`` and Catalyst
plans them end to end.

Sub-packages:

* ``functions`` -- column expressions (room keys, calendar parts, CO2 colour, ...)
* ``sources``   -- readers for landed log files, archives, weather and CSV export
* ``operators`` -- cleaning, resampling, neighbour-row windows, outliers, profiles
* ``plans``     -- end-to-end jobs over the readings tables, one per report/table
* ``streaming`` -- Structured Streaming versions of the live reports
"""

__version__ = "0.1.0"
