"""Named queries that each apply one operator to a whole table and return its full result.

Long outputs, such as token ids, are reported as SHA-256 digests so that runs are cheap to compare.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    transform,
)

from lectern.llm import katz, language, pii, quality, recipe, secrets, sharding, simhash
from lectern.llm.columns import null_to_empty
from lectern.llm.conversations import repair_conversations
from lectern.llm.divergence import SourceProfiles
from lectern.llm.embedding_duplicates import find_embedding_duplicates
from lectern.llm.tables import load_conversations, load_documents, load_embeddings
from lectern.sources.scratch import materialize
from lectern.sources.tables import repartition_small_scan


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a manifest of each document's size, checksum, shard and slot, plus its shard after adding one shard."""
    text_bytes = null_to_empty("text").cast("binary")
    size = octet_length(text_bytes).cast("long") + 1
    manifest_df = load_documents(spark, data_dir).select(
        "doc_id", size.alias("size"), crc32(text_bytes).alias("text_crc32")
    )
    sharded_df = sharding.assign_shards(
        manifest_df.withColumn("law", lit("key")), "doc_id", recipe.NUM_SHARDS
    )
    return sharded_df.withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", recipe.NUM_SHARDS + 1)
    )


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log probability under a Katz model trained on 6/7 of the corpus, with an add-one baseline."""
    held_out = _is_held_out(folds=7)
    scores_df = katz.train_and_score(
        repartition_small_scan(load_documents(spark, data_dir)),
        ~held_out,
        recipe.NGRAM_ORDER,
    )
    base_score = col("unigram_score").alias("base_score")
    count_columns = ["n_tokens", "n_known", "train_tokens"]
    return scores_df.select(
        "doc_id", held_out.alias("held_out"), *count_columns, base_score, "score"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group, and whether it is kept as the group's representative."""
    return find_embedding_duplicates(
        load_embeddings(spark, data_dir), recipe.MIN_COSINE
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credential spans in each text. The counts and digest cover only matches of known patterns."""
    scanned_df = secrets.scan_secrets(load_documents(spark, data_dir))
    return _build_span_report(
        scanned_df,
        "secrets",
        [pattern.kind for pattern in secrets.SECRET_PATTERNS],
        "by_entropy",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language using profiles trained on the labels of 3/4 of the corpus."""
    docs = repartition_small_scan(load_documents(spark, data_dir)).withColumn(
        "held_out", _is_held_out(folds=4)
    )
    predictions_df = language.identify_languages(
        docs, language.LanguageProfiles.learn(docs.where("NOT held_out"))
    )
    return predictions_df.select(
        "doc_id", "held_out", col("language.lang").alias("lang_pred"), "language.score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, and the first slot it appears in."""
    return recipe.build_mixture(load_documents(spark, data_dir)).usage()


def pii_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each text. The counts and digest exclude spans flagged as ``disguised``."""
    return _build_span_report(
        pii.scan_pii(repartition_small_scan(load_documents(spark, data_dir))),
        "pii",
        pii.PII_KINDS,
        "disguised",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's hex-encoded SimHash fingerprint and its near-duplicate group."""
    docs = repartition_small_scan(load_documents(spark, data_dir))
    groups_df = simhash.find_near_duplicates(
        docs, recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's token count, with digests of the token ids and the decoded bytes."""
    docs = repartition_small_scan(load_documents(spark, data_dir)).withColumn(
        "coded", recipe.load_encoding().round_trip("text")
    )
    return docs.select("doc_id", "coded.*").select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turns of each conversation after the minimum-cost edits that make its roles alternate."""
    return repair_conversations(load_conversations(spark, data_dir)).turns()


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's distance to every other source in the same language, and its most overrepresented terms."""
    profiles = SourceProfiles.of(
        repartition_small_scan(load_documents(spark, data_dir)),
        recipe.MIN_TERM_DOCUMENTS,
    )
    pairs_df = profiles.distances().selectExpr(
        "lang", "source", "'pair' AS part", "other AS item", "value", "rank"
    )
    terms_df = profiles.telling_terms(recipe.NUM_DISTINCTIVE_TERMS)
    return pairs_df.union(
        terms_df.selectExpr("lang", "source", "'term'", "term", "value", "rank")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's basic counts, its quality score from the label model, and whether it is kept."""
    votes_df = materialize(
        quality.with_votes(
            repartition_small_scan(load_documents(spark, data_dir))
        ).select("doc_id", "stats", "votes")
    )
    quality_score = quality.LabelModel.fit(votes_df).quality()
    fails_checks = quality.fails_basic_checks(
        recipe.MIN_WORDS, recipe.MAX_REPEATED_PERCENT
    )
    count_columns = [
        f"stats.{name}"
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    ]
    is_kept = ~fails_checks & (quality_score >= recipe.MIN_QUALITY)
    return votes_df.select(
        "doc_id",
        *count_columns,
        fails_checks.alias("base_failed"),
        is_kept.alias("kept"),
        quality_score.alias("quality"),
    )


def _is_held_out(folds: int) -> Column:
    """Return whether a document is in the held-out fold. Documents with a null id are never held out."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(2)


def _build_span_report(
    scanned_df: DataFrame, spans: str, kinds: Sequence[str], exclude_flag: str
) -> DataFrame:
    """Return counts and a digest of the spans without ``exclude_flag`` set, plus all spans as ``kind:start:end``."""

    def format_spans(span_array: Column | str) -> Column:
        return array_join(
            transform(
                span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter(spans, lambda span: ~span[exclude_flag])
    digest = sha2(format_spans(base_spans), 256).alias("base_sha256")
    return scanned_df.select(
        "doc_id", *map(count_spans, kinds), digest, format_spans(spans).alias("spans")
    )
