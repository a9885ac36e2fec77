"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame that runs on Spark
tasks and shuffles. ``queries`` applies every operator to whole landed tables. ``text`` holds
the shared Arrow and NumPy helpers. Nothing else in the library imports this subpackage.
"""
