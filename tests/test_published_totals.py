"""Word totals published to a topic, on made-up messages that arrive in three starts."""

import datetime as dt
from collections import Counter

from tallyflow.plans import streams
from tallyflow.sources.tables import MESSAGE_LOG

NOW = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
STARTS = [
    [(0, 5, b"x y"), (0, 6, None), (1, 1, b"x  z")],
    [],
    [(0, 6, None), (0, 5, b"x y"), (0, 9, b"x x"), (1, 2, b"")],
]


def test_totals_are_published_once_and_rise(spark, tmp_path):
    name, expected = f"published-{tmp_path.name}", Counter()
    seen, sent = set(), 0
    for records in STARTS:
        rows = [(None, value, "wordfeed", partition, offset, NOW) for partition, offset, value in records]
        spark.createDataFrame(rows, MESSAGE_LOG).coalesce(1).write.mode("append").parquet(f"{tmp_path}/message_log.parquet")
        new = Counter()
        for partition, offset, value in records:
            if value is not None and (partition, offset) not in seen:
                new.update(value.decode().split(" "))
            seen.add((partition, offset))
        expected += new
        sent += len(new)
        messages = streams.publish_word_totals(spark, str(tmp_path), name=name).orderBy("offset").collect()
        assert len(messages) == len({(m["partition"], m["offset"]) for m in messages}) == sent
        totals, places = {}, {}
        for message in messages:
            word, total = bytes(message["key"]).decode(), int(bytes(message["value"]))
            assert total > totals.get(word, 0) and places.setdefault(word, message["partition"]) == message["partition"]
            totals[word] = total
        assert totals == expected
