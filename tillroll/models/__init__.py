"""Scoring and forecasting models.

Spark scans the data; only coefficients, centroids and other fixed-size summaries are collected to the driver. The
predictive jobs hold out the last days before the cutoff and report the actual outcome alongside each
prediction, so that every run can be evaluated.
"""
