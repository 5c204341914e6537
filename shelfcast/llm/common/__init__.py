"""Shared corpus utilities: tokenization, hashing, document keys and bounded Bloom filters."""
