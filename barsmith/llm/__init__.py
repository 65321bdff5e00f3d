"""Preparation of text corpora for language-model training: classify, de-duplicate, encode, pack, shard."""
