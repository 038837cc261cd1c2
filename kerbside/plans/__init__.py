"""Predefined jobs and reports. Each takes a SparkSession and the input data directory.

A plan binds library functions to table names and default parameters. Plans that write output start
from an empty warehouse in the shared checkpoint directory, unless given one to resume from.
"""
