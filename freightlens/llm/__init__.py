"""Training-corpus jobs: text quality, filtering, deduplication, decontamination and tokens.

Nothing else in the package imports this subpackage.
"""
