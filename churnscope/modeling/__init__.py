"""Churn models on the per-user feature matrix, with MLlib.

``prepare``    – split by user hash, scaling and gender encoding fitted on
                 the fitting rows only.
``classifiers`` – the six model types and how each is scored.
``evaluation`` – exact area under the ROC curve.
``selection``  – hashed cross-validation folds, model comparison, grid
                 search, final fit and held-out scoring.
"""
