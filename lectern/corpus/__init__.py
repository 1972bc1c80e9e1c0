"""Analytics over a corpus of articles, represented as ``file_name, body`` DataFrames with one row per file."""
