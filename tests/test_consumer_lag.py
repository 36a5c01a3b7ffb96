"""Lag of consumer groups over several topics."""

from tillroll.operators.offsets import consumer_lag


def test_groups_stand_on_topics_where_they_never_committed(spark):
    messages = spark.createDataFrame(
        [("a", 0, 5), ("a", 0, 6), ("b", 1, 3)], "topic string, partition int, offset long"
    )
    commits = spark.createDataFrame(
        [("one", "a", 0, 6, 1), ("two", "b", 1, 4, 1)],
        "group_id string, topic string, partition int, committed_offset long, committed_at long",
    )
    found = {(r.group_id, r.partition): (r.position, r.lag, r.reset) for r in consumer_lag(messages, commits).collect()}
    assert found == {("one", 0): (6, 1, False), ("one", 1): (3, 1, True), ("two", 0): (5, 2, True), ("two", 1): (4, 0, False)}
    assert consumer_lag(messages, commits.limit(0)).isEmpty()
