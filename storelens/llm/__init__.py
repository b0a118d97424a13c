"""Operators that prepare web text for language-model training.

Every operator takes and returns Spark DataFrames and keeps its work on the
executors; see the module of each for its method, parameters and edge cases.
"""
