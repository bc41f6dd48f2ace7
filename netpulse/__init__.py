"""netpulse: network-traffic time-series analytics on Apache Spark.

Interface counters, uploaded rate datasets and traffic-matrix files become
rate series; the series get calendar, rolling, lag and trend features and
z-score anomaly flags; reports, profiles and distributions summarise them;
and per-series LSTM models are trained, scored and used for forecasts. Every
step is a DataFrame-to-DataFrame function over many series at once.
"""

__version__ = "0.1.0"
