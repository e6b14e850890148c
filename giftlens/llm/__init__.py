"""Preparation of text corpora for training: tokens, duplicates, quality, personal data, language, mixing."""
