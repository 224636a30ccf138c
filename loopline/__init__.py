"""loopline: road-traffic feature tables on Spark.

Turns raw roadside station readings, station positions and hourly weather into
per-bucket feature tables (volume, mean speed, completeness, position and
weather) for traffic forecasting, plus the reports that assess the inputs.
"""

__version__ = "0.1.0"
