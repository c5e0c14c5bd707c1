"""Training, tuning and inference for fraud classifiers.

A hyperparameter search fits up to 300 models on the same data, so models are trained in batches that share each pass.
Rows stay in their input partitions: each pass computes small partial aggregates for the whole batch, and Spark merges
them.
"""
