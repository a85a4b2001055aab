"""Reject lists partition their inputs, and reject counts add up to them."""

import pytest
from pyspark.sql import functions as F

from tickforge.operators import bars as B
from tickforge.plans import batch


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_reject_laws(spark, data_root, which):
    d = f"{data_root}/{which}"
    silver = batch.silver_ticks(spark, d)
    assert silver.where(B.usable()).count() + batch.bar_input_rejects(spark, d).count() == silver.count()
    msgs = batch.tick_messages(spark, d)
    assert batch.bronze_ticks(spark, d).count() + batch.message_rejects(spark, d).count() == msgs.count()
    lines = batch.price_lines(spark, d)
    headers = lines.where(F.col("line").startswith("timestamp")).count()
    n_csv = batch.csv_rejects(spark, d).count()
    counts = {(r["stage"], r["reason"]): r["n"] for r in batch.reject_counts(spark, d).collect()}
    assert sum(v for (s, _), v in counts.items() if s == "csv") == n_csv
    assert sum(v for (s, _), v in counts.items() if s == "message") == msgs.count() - batch.bronze_ticks(spark, d).count()
    assert sum(v for (s, _), v in counts.items() if s == "bars") == silver.count() - silver.where(B.usable()).count()
    assert n_csv + headers <= lines.count()
