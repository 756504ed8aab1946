"""One very busy user: the chunked numbering equals numbering the whole user at once."""

from __future__ import annotations

import datetime as dt
import random

from clicktrail.config import Tuning
from clicktrail.operators import sessions as S
from clicktrail.sources.tables import CLICK_EVENTS_SCHEMA
from tests.oracle import normalized
from tests.test_sessions import T0, event


def test_busy_user_across_many_chunks(spark):
    rng = random.Random(7)
    tokens = rng.choices(["Oa", "Ob", "P1", "P2", "C", "X"], weights=[2, 2, 3, 3, 3, 5], k=20000)
    rows = []
    for i, t in enumerate(tokens):
        # Ties and out-of-order arrival: several events share a second.
        when = T0 + dt.timedelta(seconds=i // 3)
        rows.append(event("hot", i, t, when))
    rows += [event(None, i, t) for i, t in enumerate(["Oa", "P1", "C", "P2", "C"])]
    clicks = spark.createDataFrame(rows, CLICK_EVENTS_SCHEMA).repartition(8)
    whole = S.session_segments(clicks, tuning=Tuning(chunk_seconds=0))
    chunked = S.session_segments(clicks, tuning=Tuning(chunk_seconds=60))
    key = lambda df: sorted(normalized(map(tuple, df.collect())), key=repr)
    assert key(chunked) == key(whole)
    assert chunked.where("userId = 'hot'").count() > 1000
