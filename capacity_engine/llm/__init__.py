"""Preparation of text corpora for language-model training: copies, mixing, packing, search, scans."""
