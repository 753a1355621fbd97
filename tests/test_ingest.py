import pytest
from pyspark.sql import functions as F

from chatpulse.plans import ingest
from chatpulse.sources import tables
from tests.oracle import assert_same_rows

CASES = [
    (ingest.channel_directory_job, ingest.CHANNEL_DIRECTORY_SQL),
    (ingest.directory_channels_job, ingest.DIRECTORY_CHANNELS_SQL),
    (ingest.malformed_listings_job, ingest.MALFORMED_LISTINGS_SQL),
    (ingest.drop_echo_job, ingest.DROP_ECHO_SQL),
    (ingest.subscribed_messages_job, ingest.SUBSCRIBED_MESSAGES_SQL),
    (ingest.malformed_messages_job, ingest.MALFORMED_MESSAGES_SQL),
    (ingest.ingest_chat_job, ingest.INGEST_CHAT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_cross_check_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), sf01, sql)


def test_kept_rejected_and_dropped_partition_the_input(spark, sf01):
    messages = tables.chat_messages(spark, sf01)
    listings = tables.stream_listings(spark, sf01)
    records, rejects = ingest.ingest_chat(messages, listings)
    echoes = messages.where(F.col("echo")).count()
    valid = messages.where(~F.coalesce(F.col("echo"), F.lit(False)) & F.col("channel").isNotNull() & F.col("timestamp").isNotNull())
    unlisted = valid.count() - records.count()
    assert records.count() + rejects.count() + echoes + unlisted == messages.count()
    assert unlisted >= 0


def test_directory_case_and_duplicates_do_not_matter(spark):
    # Made-up directory responses for the test.
    bodies = [
        (1, '{"data":[{"user_name":"PixFox_Live"},{"user_name":"pixfox_live"},{"user_name":null},{}],"pagination":{}}'),
        (2, '{"data":[{"user_name":"PIXFOX_LIVE"},{"user_name":""}]}'),
        (3, '{"error":"Too Many Requests","status":429}'),
        (4, '{"data":[{"user_name":"cut'),
        (5, "<html>503</html>"),
    ]
    listings = spark.createDataFrame(
        [(rid, None, 200, body) for rid, body in bodies], "response_id long, fetched_at timestamp, status int, body string"
    )
    from chatpulse.operators.directory import channel_directory, directory_channels, malformed_listings

    assert channel_directory(listings).count() == 6
    got = {(r.channel, r.entries) for r in directory_channels(listings).collect()}
    assert got == {("pixfox_live", 3)}
    reasons = {r.response_id: r.reason for r in malformed_listings(listings).collect()}
    assert reasons == {3: "no data array", 4: "not json", 5: "not json"}
    messages = spark.createDataFrame(
        [("1", "PixFox_Live"), ("2", "pixfox_live"), ("3", None), ("4", "other")], "id string, channel string"
    )
    from chatpulse.operators.directory import subscribed_messages

    assert sorted(r.id for r in subscribed_messages(messages, directory_channels(listings)).collect()) == ["1", "2"]


def test_semi_join_without_broadcast_gives_the_same_rows(spark, sf01):
    from chatpulse.operators.directory import directory_channels, subscribed_messages

    messages = tables.chat_messages(spark, sf01)
    channels = directory_channels(tables.stream_listings(spark, sf01))
    shuffled = subscribed_messages(messages, channels, limit=0)
    assert sorted(map(tuple, shuffled.select("id", "received_at").collect())) == sorted(
        map(tuple, subscribed_messages(messages, channels).select("id", "received_at").collect())
    )
