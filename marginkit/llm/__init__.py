"""Preparation of training text: language, toxicity, duplicates, mixing, tokens, scores, URL rules, vectors."""
