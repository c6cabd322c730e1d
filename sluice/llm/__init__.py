"""Training-data preparation: filtering, deduplicating, decontaminating, packing and auditing text corpora."""
