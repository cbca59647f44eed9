"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames. ``jobs`` applies them to the tables of a
data folder. Python code runs inside tasks on Arrow batches, so executors need this
package, NumPy and PyArrow.
"""
