"""DataFrame operators over many time series at once.

Each function takes a DataFrame and a :class:`netpulse.spec.SeriesSpec` and
returns a DataFrame, so steps chain with ``DataFrame.transform``.
"""
