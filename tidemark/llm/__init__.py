"""Text preprocessing for language model training: filtering, deduplication, mixing, tokenization, packing and search.

Nothing else in the library depends on this package. It requires ``tokenizers`` and ``xxhash`` on every executor.
"""
