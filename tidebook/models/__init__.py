"""Iterative estimators and ML models for the order book, polls and price history."""
