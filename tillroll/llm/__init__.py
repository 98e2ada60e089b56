"""Operators for preparing language-model training data, and their jobs.

Each operator module takes DataFrames and returns DataFrames; ``jobs`` applies
them to the tables of one source folder.
"""
