"""Preparation of training text: cleaning, de-duplication, mixing, tokenizing, search and archives."""
