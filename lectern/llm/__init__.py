"""Operators that prepare a text corpus for training language models. Nothing else in Lectern depends on them."""
