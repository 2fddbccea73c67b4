"""Models trained on fleet data.

Spark aggregates the training examples into summary statistics, the coefficients are solved from those, and
predictions are plain column expressions.
"""
