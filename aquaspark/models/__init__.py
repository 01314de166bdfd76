"""Per-zone model fitting.

Linear least squares runs as Spark aggregates (a centred Gram matrix per key) with a tiny solve
per key; tree ensembles, the neural regressor and the isolation forest run as grouped fits, one
bounded training set per task, with NumPy learners inside ``applyInPandas``.
"""
