"""Classifier training on Spark: the neural network and two baseline models."""
