"""smogline: hourly air-quality analytics on Spark.

The library turns hourly readings from a network of monitoring stations into
cleaned series, features, a breakpoint-based air-quality index with its health
category, tree classifiers and their Shapley explanations, and per-station
summaries. Every step is a DataFrame transformation that Spark plans and runs.
"""

__version__ = "0.1.0"
