"""Operators for preparing language-model training data on Spark.

Each module holds one operator as functions from DataFrame to DataFrame;
``queries`` applies them to the stored tables.
"""
