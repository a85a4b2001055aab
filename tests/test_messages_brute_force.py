"""The Spark decode of every stored payload equals a plain-Python decode of the same rules."""

import pytest

from compare import diff
from payload_rules import decode
from tickforge.operators.messages import tag_messages
from tickforge.plans.batch import tick_messages


COLS = ["message_id", "reason", "timestamp", "symbol", "price", "volume", "exchange", "data_source"]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_decode_matches_python(spark, data_root, which):
    msgs = tick_messages(spark, f"{data_root}/{which}")
    def fields_of_accepted(row: dict) -> dict:
        # Typed fields are defined only for accepted deliveries.
        return row if row["reason"] is None else {**{c: None for c in COLS}, "message_id": row["message_id"], "reason": row["reason"]}

    got = [fields_of_accepted(r.asDict()) for r in tag_messages(msgs).select(*COLS).collect()]
    want = []
    for r in msgs.select("message_id", "payload").collect():
        want.append(dict(zip(COLS, (r["message_id"],) + decode(bytes(r["payload"])))))
    assert diff(got, want, COLS) is None, diff(got, want, COLS)
