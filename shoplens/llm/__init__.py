"""Corpus preparation for language-model training: filtering, deduplication, decontamination, packing and output."""
