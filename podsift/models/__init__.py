"""Classifiers that run training and inference on the executors."""
