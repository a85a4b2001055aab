"""Price files screened by the feed, against medians taken in plain Python."""

from statistics import median

import pytest

from tickforge.operators.bars import usable
from tickforge.operators.messages import decoded_feed
from tickforge.plans import batch, screening


def test_lines_are_judged_by_the_hours_median(spark, data_root):
    folder, prices = f"{data_root}/sf0.001", {}
    for r in decoded_feed(batch.tick_messages(spark, folder)).where(usable()).collect():
        prices.setdefault((r.symbol, r.timestamp.replace(minute=0, second=0, microsecond=0)), []).append(r.price)
    found = screening.screen_files_by_feed(spark, folder).collect()
    assert len(found) == batch.cleanse_price_lines(spark, folder).count()
    for r in found:
        same = prices.get((r.symbol, r.timestamp.replace(minute=0, second=0, microsecond=0)), [])
        assert r.feed_messages == len(same)
        if len(same) < 3:
            assert (r.feed_price, r.deviation, r.verdict) == (None, None, "unchecked")
        else:
            assert r.feed_price == pytest.approx(median(same)) and r.deviation == pytest.approx(r.price / median(same) - 1)
            assert r.verdict == ("off" if abs(r.deviation) > 0.02 else "agrees")
    assert len({r.verdict for r in found}) > 1
