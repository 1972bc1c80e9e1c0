"""Jobs that write all of an operator's outputs to a single directory and publish it atomically."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, regexp_count, zeroifnull

from lectern.llm import recipe
from lectern.llm.columns import wrap_rows, unwrap_rows
from lectern.llm.conversations import repair_conversations, build_training_examples
from lectern.llm.divergence import SourceProfiles
from lectern.llm.quality import RULES, LabelModel, fails_basic_checks, with_votes
from lectern.session import run_concurrently
from lectern.sources.outputs import publish_table, publishing
from lectern.sources.scratch import materialized


def write_repaired_conversations(
    turns: DataFrame, output: str, max_pairs: int = recipe.PAIRS_PER_EXAMPLE
) -> None:
    """Write the repaired ``turns``, JSON training ``examples``, a per-conversation ``report`` and its ``totals``.

    See ``repair_conversations`` for edge-case handling. Empty input produces empty tables and zero totals.
    """
    with publishing(turns.sparkSession, output) as staging_dir:
        repair = repair_conversations(turns)
        repaired, report = run_concurrently(
            turns.sparkSession,
            partial(publish_table, repair.turns(), f"{staging_dir}/turns"),
            partial(publish_table, repair.report(), f"{staging_dir}/report"),
        )
        build_training_examples(repaired, max_pairs).write.json(
            f"{staging_dir}/examples", ignoreNullFields=False
        )
        edit_codes = {"kept": "K", "reroled": "R", "deleted": "D", "inserted": "I"}
        report.agg(
            count("*").alias("conversations"),
            count_if(col("audit").rlike("[^K]")).alias("changed"),
            *[
                zeroifnull(F.sum(regexp_count("audit", lit(code)))).alias(name)
                for name, code in edit_codes.items()
            ],
            zeroifnull(F.sum("cost")).alias("cost"),
        ).write.parquet(f"{staging_dir}/totals")


def write_source_audit(
    docs: DataFrame, output: str, k: int = recipe.NUM_DISTINCTIVE_TERMS
) -> None:
    """Write pairwise source ``distances``, each source's top ``k`` distinctive ``terms``, and an ``overview``.

    The ``profiles`` are saved too, so later analyses do not need to rescan the texts. See ``SourceProfiles.of`` for
    edge-case handling.
    """
    with publishing(docs.sparkSession, output) as staging_dir:
        profiles = SourceProfiles.of(docs, recipe.MIN_TERM_DOCUMENTS)
        distances, *_ = run_concurrently(
            docs.sparkSession,
            lambda: publish_table(profiles.distances(), f"{staging_dir}/distances"),
            lambda: profiles.telling_terms(k).write.parquet(f"{staging_dir}/terms"),
            partial(profiles.save, f"{staging_dir}/profiles"),
        )
        profiles.overview(distances).write.parquet(f"{staging_dir}/overview")


def write_quality_filter(
    docs: DataFrame, output: str, model: LabelModel | None = None
) -> None:
    """Split the rows into ``kept`` and ``rejected``, and write a ``rules`` report and the model as ``model.json``.

    If ``model`` is omitted, one is fitted on ``docs``; pass a previous run's model to score a new batch consistently.
    Kept rows retain the input schema. Rejected rows also get ``quality``, ``base_failed`` and ``objections`` (the rules
    that voted to reject), replacing any existing columns with those names. Null and empty texts are rejected, long
    texts are scored without truncation, and duplicate rows get the same result.
    """
    spark = docs.sparkSession
    rules = model.rules if model else RULES
    votes_plan = with_votes(wrap_rows(docs, text=col("text")), rules).drop("text")
    with publishing(spark, output) as staging_dir, materialized(votes_plan) as votes:
        model = model or LabelModel.fit(votes, rules)
        fails_checks = fails_basic_checks(recipe.MIN_WORDS, recipe.MAX_REPEATED_PERCENT)
        diagnostic_cols = {
            "quality": model.quality(),
            "base_failed": fails_checks,
            "objections": model.objections(),
        }
        scored = votes.withColumns(diagnostic_cols)
        is_kept = ~fails_checks & (col("quality") >= recipe.MIN_QUALITY)
        run_concurrently(
            spark,
            partial(
                unwrap_rows(scored.where(is_kept)).write.parquet, f"{staging_dir}/kept"
            ),
            partial(
                unwrap_rows(scored.where(~is_kept), *diagnostic_cols).write.parquet,
                f"{staging_dir}/rejected",
            ),
            partial(
                model.rule_report(votes, recipe.MIN_QUALITY).write.parquet,
                f"{staging_dir}/rules",
            ),
        )
        model.save(spark, f"{staging_dir}/model.json")
