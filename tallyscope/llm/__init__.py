"""Preparation of text corpora for model training: archives, cleaning, matching, tokens and formatting."""
