"""Operator parameters shared by the named queries and the corpus pipeline."""

from pyspark.sql import DataFrame

from lectern.llm.bpe import BytePairEncoding
from lectern.llm.mixing import Mixture, mix_sources, round_robin_weights

NUM_SHARDS = 8
NGRAM_ORDER = 2
MIN_COSINE = 0.95
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
# Even one word of a trained language scores well above this threshold; other scripts and random letters score below.
MIN_LANGUAGE_SCORE = 0.2
# Predictions with a smaller margin are ambiguous, e.g. for a text split evenly between two languages.
MIN_LANGUAGE_MARGIN = 0.03
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
PAIRS_PER_EXAMPLE = 32
MIN_TERM_DOCUMENTS = 3
NUM_DISTINCTIVE_TERMS = 200
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_QUALITY = 0.5


def build_mixture(docs: DataFrame) -> Mixture:
    return mix_sources(
        docs, round_robin_weights(SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS
    )


def load_encoding() -> BytePairEncoding:
    return BytePairEncoding.load(VOCABULARY_FILE)
