"""Operators that prepare text for language-model training: near-copy and
passage removal, classifiers, personal data, search, tokens and packing."""
