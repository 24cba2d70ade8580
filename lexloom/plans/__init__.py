"""Predefined jobs over a directory of input tables, each a function of `(spark, data_dir)`.

They also serve as usage examples for the library. `inputs` declares the tables. Any data a plan
writes goes to a new directory under the session's shared checkpoint directory.
"""
