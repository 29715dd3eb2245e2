"""Sensor time-series cleaning and publishing on Spark.

Readings arrive in four normalised relations (devices, sensors, messages and
readings).  The library joins them, pivots each message time to one cell per
sensor, fills gaps, repairs out-of-range soil readings and publishes hourly
means and each device's latest state as keyed JSON documents.  Every step is a
DataFrame transformation built from Spark's own expressions.
"""

from siltwave.config import RANGE_RULES, Settings

__all__ = ["RANGE_RULES", "Settings"]
