"""The monthly digest against SQL over the same tables."""

import pytest

from pennyflow.plans.insight_jobs import CARD_MONTHLY_DIGEST_SQL, card_monthly_digest
from sqlcheck import assert_same, duck
from tablefolders import tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_digest_equals_sql(spark, scale):
    assert_same(card_monthly_digest(spark, tables(scale)), duck(tables(scale)), CARD_MONTHLY_DIGEST_SQL)
