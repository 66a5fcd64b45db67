"""Learners, saved models and backtests, built on Spark MLlib."""
