"""Operators that prepare text for language-model training.

Each module holds one operator as a function on DataFrames, and the query that
applies it to the stored tables. Rules shared by all of them:

* A null text counts as empty. Empty tables give empty results.
* Result columns replace input columns of the same name; other columns are
  either carried along or left out, as each docstring says.
* Intermediate tables lie in the shared folder of ``spark.checkpoint.dir``.
"""
