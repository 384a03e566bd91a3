"""Sentiment analysis of company news headlines."""
