"""Corpus operators for preparing language-model training data: near-duplicate
joins, passage and line removal, language and quality models, nearest
neighbours, token files, packing and source mixing."""
