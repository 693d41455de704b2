"""Sentiment model training and inference over text columns."""
