"""Jobs that train models as alternatives to the library's hand-tuned rules and weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrisk.operators import learning, reviews
from payrisk.plans.holdout import Holdout
from payrisk.queries.reading import open_run
from payrisk.settings import DEFAULTS, Settings
from payrisk.sources.inputs import RawTables
from payrisk.sources.scratch import materialize


def learned_signal_weights(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit the twelve signal weights using analyst dispositions as labels."""
    flags = open_run(spark, data_dir, settings).account_flags
    status = reviews.case_status(RawTables(spark, data_dir).reviews())
    return learning.learned_signal_weights(flags, status)


def learned_account_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score test-period accounts with a model fitted on the train period."""
    scores_by_period = Holdout(open_run(spark, data_dir, settings)).each(
        lambda run: run.scores
    )
    return learning.learned_account_scores(**scores_by_period)


def learned_payment_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score test-period payments with a model fitted on the train period."""
    holdout = Holdout(open_run(spark, data_dir, settings))
    edges_by_period = holdout.each(lambda run: materialize(run.payment_edges, "edges"))
    return learning.learned_payment_scores(**edges_by_period, settings=settings)


def learned_peer_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster accounts by activity so that low-activity accounts are ranked against their peers."""
    return learning.learned_peer_groups(
        open_run(spark, data_dir, settings, keep=["scores"]).scores
    )
