"""Fitted models on Spark ML: topic models, compliance classifiers and word vectors."""
