"""Predict a student's probability of passing a course from attendance and course attributes.

Students are assigned to folds by a hash of their id, and each fold is scored by a logistic regression trained on
the other folds. These out-of-fold predictions never leak a student's own results, so the metrics measured on
labeled attempts estimate performance on new students.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    lit,
    pmod,
    trim,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from lectern.enrollment.reports import parse_attendance, is_passed
from lectern.functions.values import percent
from lectern.operators.joins import union_all
from lectern.session import run_concurrently
from lectern.sources.outputs import publishing
from lectern.sources.scratch import materialize, new_scratch_path

ATTEMPT_KEY = ["student_id", "course", "period"]
NUM_FOLDS = 3
_CATEGORICAL_COLUMNS = ["course", "program", "course_type"]
_NUM_HASH_FEATURES = 1 << 12
# L2 regularization strength, in units of one attempt: a course needs dozens of results to get a sizable coefficient.
_L2_PENALTY = 10.0


def build_attempts(enrollments: DataFrame) -> DataFrame:
    """Return one row per student, course and period, with ``passed`` (null while pending) and the model inputs."""
    attended = col("classes_attended").cast("double")
    absent = col("classes_absent")
    return (
        enrollments.dropna(subset=["student_id", "course"])
        .groupBy(ATTEMPT_KEY)
        .agg(
            bool_or(is_passed()).alias("passed"),
            avg(when(parse_attendance().between(0, 100), parse_attendance())).alias(
                "attendance"
            ),
            avg(
                when(
                    (attended >= 0) & (absent >= 0),
                    percent(attended, attended + absent),
                )
            ).alias("presence"),
            F.max(
                when(col("course_credit").between(0, 30), col("course_credit"))
            ).alias("credit"),
            F.min("program").alias("program"),
            F.min("course_type").alias("course_type"),
        )
    )


@dataclass(frozen=True)
class PassModel:
    """One logistic regression per fold. A fold with no training data has an empty stage and predicts 0.5."""

    folds: list[Transformer]

    @classmethod
    def train(cls, attempts: DataFrame, path: str | None = None) -> "PassModel":
        """Train on materialized ``attempts`` and save the model to ``path``, which defaults to a scratch path."""
        labeled = _with_features(attempts.where("passed IS NOT NULL")).withColumn(
            "label", col("passed").cast("double")
        )
        fit_jobs = [
            partial(_fit, labeled.where(_fold() != fold)) for fold in range(NUM_FOLDS)
        ]
        # Save and reload: a newly fitted model's training summary holds the session, which can break task serialization.
        path = path or new_scratch_path(attempts.sparkSession, "model")
        cls(run_concurrently(attempts.sparkSession, *fit_jobs)).save(path)
        return cls.load(path)

    @classmethod
    def load(cls, path: str) -> "PassModel":
        return cls(PipelineModel.load(path).stages)

    def save(self, path: str) -> None:
        PipelineModel(self.folds).save(path)

    def score(self, attempts: DataFrame) -> DataFrame:
        """Return ``student_id, course, period, passed, attendance, pass_probability`` for training or new attempts."""
        fold_scores = []
        for fold, model in enumerate(self.folds):
            predictions = model.transform(
                _with_features(attempts.where(_fold() == fold))
            )
            probability = (
                vector_to_array(col("probability"))[1]
                if "probability" in predictions.columns
                else lit(0.5)
            )
            fold_scores.append(
                predictions.select(
                    *ATTEMPT_KEY,
                    "passed",
                    "attendance",
                    probability.alias("pass_probability"),
                )
            )
        return union_all(fold_scores)


def quality(scores: DataFrame) -> DataFrame:
    """Return one row of metrics on the labeled attempts: model AUC, attendance-only baseline AUC, and calibration."""
    labeled = scores.dropna(subset=["passed", "attendance"]).withColumn(
        "label", col("passed").cast("double")
    )
    auc_jobs = [
        partial(
            BinaryClassificationEvaluator(rawPredictionCol=score_col).evaluate, labeled
        )
        for score_col in ("pass_probability", "attendance")
    ]
    model_auc, attendance_auc = (
        (None, None)
        if labeled.isEmpty()
        else run_concurrently(scores.sparkSession, *auc_jobs)
    )
    return labeled.agg(
        count("*").alias("attempts"),
        lit(model_auc).cast("double").alias("auc"),
        lit(attendance_auc).cast("double").alias("attendance_auc"),
        avg("label").alias("share_passed"),
        avg("pass_probability").alias("mean_probability"),
    )


def write_predictions(enrollments: DataFrame, output_path: str) -> DataFrame:
    """Train and score, publish ``model``, ``scores`` and ``quality`` to ``output_path``, and return the scores."""
    spark = enrollments.sparkSession
    with publishing(spark, output_path) as staging_path:
        attempts = materialize(build_attempts(enrollments))
        PassModel.train(attempts, f"{staging_path}/model").score(
            attempts
        ).write.parquet(f"{staging_path}/scores")
        quality(spark.read.parquet(f"{staging_path}/scores")).write.json(
            f"{staging_path}/quality"
        )
    return spark.read.parquet(f"{output_path}/scores")


def _fold() -> Column:
    """Hash the student id to a fold, normalizing padding and case so that one student never spans multiple folds."""
    return pmod(xxhash64(upper(trim("student_id"))), lit(NUM_FOLDS))


def _with_features(attempts: DataFrame) -> DataFrame:
    """Add the feature vector, centering numeric features and imputing missing attendance from the class counts."""
    attendance = coalesce("attendance", "presence")
    numeric_features = {
        "level": zeroifnull((attendance - 75) / 5),
        "level_unstated": col("attendance").isNull().cast("double"),
        "level_unknown": attendance.isNull().cast("double"),
        "workload": zeroifnull(col("credit") - 3.0),
    }
    hasher = FeatureHasher(
        inputCols=_CATEGORICAL_COLUMNS,
        outputCol="categories",
        numFeatures=_NUM_HASH_FEATURES,
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_features, "categories"], outputCol="features"
    )
    return assembler.transform(hasher.transform(attempts.withColumns(numeric_features)))


def _fit(examples: DataFrame) -> Transformer:
    num_examples = examples.count()
    if not num_examples:
        return PipelineModel([])
    return LogisticRegression(
        regParam=_L2_PENALTY / num_examples, standardization=False, maxIter=50, tol=1e-4
    ).fit(examples)
