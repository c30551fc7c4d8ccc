"""Fuel-price survey pipeline and analytics on Apache Spark."""
