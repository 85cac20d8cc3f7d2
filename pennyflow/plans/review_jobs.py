"""Jobs that list what people should look at: double charges, refunds and unreliable hints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pennyflow.operators import refunds, review
from pennyflow.plans.ledger_jobs import categorized, cleaned_history


def duplicate_charge_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Past charges that repeat the same card, merchant and amount within five minutes."""
    return review.duplicate_charges(cleaned_history(spark, folder))


def match_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Past refunds with the charge that each pays back."""
    return refunds.match_refunds(cleaned_history(spark, folder))


def merchant_hint_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants whose producer hints disagree with the directory's category."""
    return review.hint_disagreement(categorized(spark, folder))
