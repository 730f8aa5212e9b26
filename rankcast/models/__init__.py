"""Fitting, evaluating, explaining and storing the podium models."""
