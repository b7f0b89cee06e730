"""Training-data operators: cleaning, deduplication, tokenisation and formatting of text corpora."""
