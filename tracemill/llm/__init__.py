"""Operations on text corpora for training language models.

Each module holds one operation on a table of documents: toxicity scoring,
near-duplicate linking, benchmark decontamination, source mixing, token files,
backoff language-model scores, document fingerprints, repeated passages,
personal data and importance resampling.
"""
