"""The request log: nothing on time is lost, whatever clocks and files do."""

import datetime as dt

from kbgram.sources.tables import COMPLETION_REQUESTS
from kbgram.streaming import request_streams as rs

START = dt.datetime(2026, 3, 2, 12, 0, tzinfo=dt.timezone.utc)


def request(i, at, delay=1.0):
    typed = START + dt.timedelta(seconds=at)
    return (i, i % 3, typed, typed + dt.timedelta(seconds=delay), "web", "some words ")


def run(spark, root, files):
    """Lands each list of made-up requests as a file and merges it as one batch."""
    derived = {"minutes": rs.minute_session_counts, "late": rs.late_requests,
               "events": rs.session_events, "contexts": rs.hourly_context_counts}
    for n, rows in enumerate(files):
        spark.createDataFrame(rows, COMPLETION_REQUESTS).coalesce(1).write.parquet(f"{root}/in/file-{n}")
        rs.start_request_log(rs.request_stream(spark, f"{root}/in/file-*"), f"{root}/tables", f"{root}/state",
                             derived, available_now=True).awaitTermination()
    return lambda table: rs.read_requests(spark, f"{root}/tables", table)


def test_fast_clocks_lose_no_request(spark, tmp_path):
    files = [[request(100 * f + i, 60 * f + i) for i in range(20)] for f in range(3)]
    files[0].append(request(1000, 30, -30.0))       # a client clock half a minute ahead
    files[0].append(request(1001, 86_400, -86_400.0))  # and one a day ahead
    read = run(spark, str(tmp_path), files)
    assert read("log").count() == read("events").count() == 62
    assert rs.minute_volume(read("minutes")).groupBy().sum("requests").first()[0] == 62
    assert read("contexts").groupBy().sum("requests").first()[0] == 62
    assert read("late").count() == 0


def test_late_files_and_copies(spark, tmp_path):
    early, new = [request(i, i) for i in range(10)], [request(50 + i, 20_000 + i) for i in range(10)]
    unseen = [request(20 + i, i + 0.5) for i in range(5)]
    read = run(spark, str(tmp_path), [early + early[:3], new, unseen + early[5:] + [request(90, 5, 601.0)]])
    assert sorted(r.request_id for r in read("log").collect()) == [*range(10), *range(20, 25), *range(50, 60), 90]
    assert [r.request_id for r in read("late").collect()] == [90]


def test_a_session_in_two_batches_counts_once_in_its_minute(spark):
    """One invented session with two requests in a minute, which arrive in different batches."""
    batches = [spark.createDataFrame([(i, 7, 5.0 + i, 6.0 + i)], "request_id long, session_id long, a double, b double")
               .selectExpr("request_id", "session_id", "timestamp_seconds(a) requested_at", "timestamp_seconds(b) received_at") for i in (1, 2)]
    counts = rs.minute_session_counts(batches[0]).unionByName(rs.minute_session_counts(batches[1]))
    got = rs.minute_volume(counts).first()
    assert (got.requests, got.sessions, got.anonymous) == (2, 1, 0)
