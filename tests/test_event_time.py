"""Implausible event times neither stop the windowed stream nor move its watermark."""

from __future__ import annotations

from feedlens.streaming import jobs

SCHEMA = "line_id LONG, movie_id INT, ts STRING"
HOUR = 3_600


def test_bad_times_go_to_the_side_table(spark, tmp_path):
    start = 1_600_000_000 // HOUR * HOUR
    # made-up ratings, one per hour, with a time in milliseconds and one of 17 digits among them
    first = [(0, 1, "99999999999999999"), (1, 1, str(start * 1000)), (2, 1, None), (3, 1, str(start))]
    batches = [first, *([(10 + i, 1, str(start + i * HOUR))] for i in range(1, 6))]
    landing = str(tmp_path / "landing")
    ratings = lambda: spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    for batch in batches:
        spark.createDataFrame(batch, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        counts = jobs.windowed_counts(ratings())
        jobs.run_to_end(lambda c=counts: jobs.run_windowed_counts(c, str(tmp_path / "counts"), str(tmp_path / "state")))
        jobs.run_to_end(lambda: jobs.run_untimed_ratings(ratings(), str(tmp_path / "untimed"), str(tmp_path / "untimed-state")))
    windows = spark.read.parquet(str(tmp_path / "counts")).selectExpr("unix_timestamp(window_start) w", "n_ratings").collect()
    assert sorted((r.w - start) // HOUR for r in windows) == [0, 1, 2, 3]
    assert {r.n_ratings for r in windows} == {1}
    assert {r.line_id for r in spark.read.parquet(str(tmp_path / "untimed")).collect()} == {0, 1, 2}
