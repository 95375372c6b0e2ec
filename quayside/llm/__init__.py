"""Operators that prepare a text corpus for training: filtering, de-duplication, scanning and packing."""
