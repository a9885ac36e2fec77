"""Made-up ratings, streamed in several orders and batches."""

import datetime as dt
import random

from marketlens.functions.grades import GRADE_SCORES
from marketlens.sources import schemas
from marketlens.sources.store import session_store
from marketlens.streaming.consensus import current_changes, stream_consensus_changes, update_consensus

RUN = dt.datetime(2022, 1, 1)


def made_up(n=400):
    r = random.Random(4)
    grades = ["Buy", "Strong Buy", "Hold", "Sell", "Reduce", "Unrated", None]
    rows = [(dt.datetime(2021, 1, 1) + dt.timedelta(hours=12 * r.randrange(120)), r.choice("WXYZ"), r.choice(grades), None, "main",
             r.choice("ABC"), RUN) for _ in range(n)]
    return rows + rows[:50]


def by_hand(rows):
    out = set()
    for stock in {r[5] for r in rows}:
        own, previous = [r for r in rows if r[5] == stock], None
        for day in sorted({r[0].date() for r in own}):
            last = {}
            for r in own:
                if r[0].date() <= day:
                    score = GRADE_SCORES.get(r[2], -99)
                    last[r[1]] = max(last.get(r[1], (r[0], score)), (r[0], score))
            scores = [s for _, s in last.values() if s != -99]
            mean = sum(scores) / len(scores) if scores else None
            cat = "Neutral" if mean is None or -0.5 < mean < 1 else "Buy" if mean >= 1 else "Sell"
            if cat != previous:
                out.add((stock, day, cat, previous, mean, len(scores)))
            previous = cat
    return out


def test_any_order_batches_and_restart_give_one_result(spark):
    rows = made_up()
    want = by_hand(rows)
    assert len(want) > 20
    for seed, files in ((1, 5), (2, 2)):
        random.Random(seed).shuffle(rows)
        store = session_store(spark, "test-consensus")
        landing, parts = store.path("landing"), [rows[k::files] for k in range(files)]
        for some in (parts[:-1], parts[-1:]):  # the stream stops after the first files and starts again
            for part in some:
                spark.createDataFrame(part, schemas.RATING_EVENTS).coalesce(1).write.mode("append").parquet(landing)
            stream_consensus_changes(spark, landing, store, store.path("checkpoint"), files_per_batch=1).awaitTermination()
        assert sorted(map(str, map(tuple, current_changes(store).collect()))) == sorted(map(str, want))
        # The last batch comes once more, as after a lost commit.
        update_consensus(store, spark.createDataFrame(parts[-1], schemas.RATING_EVENTS), files - 1)
        assert set(map(tuple, current_changes(store).collect())) == want and current_changes(store).count() == len(want)
