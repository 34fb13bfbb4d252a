"""Regression and classification models, hyperparameter tuning and the voting ensemble."""
