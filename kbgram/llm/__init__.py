"""Preparing text corpora for language-model training: filtering, near-duplicate
removal, language identification, tokenizing and packing."""
