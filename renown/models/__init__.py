"""Sentiment models: fitting, saving, loading and scoring."""
