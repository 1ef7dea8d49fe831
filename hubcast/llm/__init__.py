"""Preparing training text for language models, from raw documents to token ids."""
