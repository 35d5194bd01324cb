"""Operators that turn raw web text into training data for language models:
near-duplicate and exact duplicate removal, benchmark decontamination, quality
scoring, HTML extraction, chat formatting, tokenised output, packing and WARC
archives. Nothing outside this subpackage depends on it."""
