"""Regression models fitted per series on Spark.

Linear and ridge models are fitted from per-series moment aggregates;
nearest neighbours from a blocked join; support vector regression from
Newton steps that aggregate gradient and curvature on Spark; trees grow
level by level with window scans over every series at once.
"""
