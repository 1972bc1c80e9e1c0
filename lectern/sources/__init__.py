"""I/O utilities for input tables, text files, atomic outputs and updatable tables."""
