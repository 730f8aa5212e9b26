"""Evaluation of published podium probabilities against actual race results."""
