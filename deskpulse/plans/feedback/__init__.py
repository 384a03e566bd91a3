"""Sentiment analysis of customer feedback files."""
