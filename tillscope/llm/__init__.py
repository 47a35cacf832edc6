"""Preparation of text corpora for language models: filters, near-duplicate
removal, token counts and encodings, secret scans, source mixing, fingerprints,
vector search, hard negatives, languages, token alignment and chat formatting.
Each module holds one operator on DataFrames and the query that applies it to a
folder of tables."""
