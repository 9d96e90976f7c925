"""Per-symbol next-close models: features, validation, model selection and recursive forecasts.

Spark builds features and folds with window functions, distributes training across the cluster, and
scores and selects models with aggregations. Only an individual fit on one symbol's rows runs in
NumPy inside a task. Its input size is bounded because there is one row per trading day.
"""
