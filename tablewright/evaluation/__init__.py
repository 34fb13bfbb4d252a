"""Classifier evaluation.

Most functions take a scored DataFrame with a ``label`` column and an array of per-class scores, which
can come from this library or an external model. ``by`` lists grouping columns, such as the model name;
each group is evaluated separately in the same pass.
"""
