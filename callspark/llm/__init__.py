"""Operators and a pipeline that prepare documents for training language models."""
