"""Lasting fact tables: repeated days, late posts, deletions, and reports that come from the tables alone."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postlens.operators import facts, panels
from postlens.plans import backfill, daily, queries
from postlens.plans.inputs import Inputs
from postlens.sources.fact_store import FactStore
from tests.helpers import data_dir, normalized_rows, spark_frame


def enriched_rows(spark, rows):
    """Made-up enriched posts: id, time and hashtags, all of them located and positive."""
    df = spark.createDataFrame(rows, "id long, time string, hashtags array<string>, run_date date")
    return df.select("id", F.to_timestamp("time").alias("time"), F.lit("X").alias("country"), F.lit(1.0).alias("lat"),
                     F.lit(2.0).alias("lon"), F.lit("Positive").alias("sentiment"), "hashtags",
                     F.array().cast("array<string>").alias("keywords"), "run_date")


def ids(table):
    return sorted(row["id"] for row in table.collect())


D1, D2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)


def test_days_are_replaced_and_deleted_posts_stay_out(spark, scratch):
    stored = FactStore(spark, f"{scratch}/facts")
    assert ids(stored.table("hashtags")) == []
    first = [(1, "2026-03-01 10:00:00", ["a"], D1), (1, "2026-03-01 10:00:00", ["a"], D1), (2, "2026-02-27 10:00:00", [], D1)]
    second = [(3, "2026-03-02 10:00:00", ["b"], D2), (4, "2026-03-01 23:59:59", ["c"], D2)]
    both = facts.fact_rows(enriched_rows(spark, first + second), "run_date")
    stored.replace_days(both, [D1, D2])
    stored.replace_days(both.where(F.col("run_date") == F.lit(D2)), [D2])
    assert ids(stored.table("sentiments")) == [1, 1, 2, 3, 4]
    assert ids(stored.table("hashtags", D1, D2)) == [1, 1, 4]
    removed = stored.delete_posts(spark.createDataFrame([(1,), (1,), (9,), (None,)], "post_id long"))
    assert sorted(map(tuple, removed.collect())) == [(1, 2, 2, 2, 0), (9, 0, 0, 0, 0)]
    assert ids(stored.table("locations")) == [2, 3, 4]
    stored.replace_days(facts.fact_rows(enriched_rows(spark, [(1, "2026-03-01 10:00:00", ["a"], D1),
                                                              (9, "2026-03-01 10:00:00", ["a"], D1)]), "run_date"), [D1])
    assert ids(stored.table("sentiments")) == [3, 4]
    stored.replace_days(both.limit(0), [D2])
    assert ids(stored.table("sentiments")) == []


def test_a_load_cut_off_before_its_end_is_not_read(spark, scratch, monkeypatch):
    stored = FactStore(spark, f"{scratch}/facts")
    rows = facts.fact_rows(enriched_rows(spark, [(1, "2026-03-01 10:00:00", ["a"], D1)]), "run_date")
    stored.replace_days(rows, [D1])
    with monkeypatch.context() as broken, pytest.raises(InterruptedError):
        broken.setattr(stored, "_make_current", lambda loads: (_ for _ in ()).throw(InterruptedError))
        stored.replace_days(rows, [D1])
    assert ids(stored.table("sentiments")) == [1]


def test_reports_equal_the_dashboard_of_what_had_landed(spark, scratch):
    inputs = Inputs(spark, data_dir("odd"))
    folder = f"{scratch}/facts"
    got = spark_frame(daily.daily_store_and_report(spark, data_dir("odd"), folder))
    panel_list = panels.read_panels(inputs.table("panel_catalog"))
    for run in (dt.date(2026, 3, 3), dt.date(2026, 3, 13)):
        inputs = Inputs(spark, data_dir("odd"))
        inputs.feed = inputs.feed.where(F.to_date("broker_ts") <= F.lit(run))
        expected = panels.dashboard(panel_list, facts.fact_rows(inputs.enriched), run - dt.timedelta(6), run + dt.timedelta(1))
        assert normalized_rows(got[got.run_date == run].drop(columns="run_date")) == normalized_rows(spark_frame(expected))
    again = spark_frame(daily.daily_store_and_report(spark, data_dir("odd"), folder, [dt.date(2026, 3, 4)]))
    assert normalized_rows(again) == normalized_rows(got)
    assert Counter(got.run_date).keys() == {row[0] for row in Inputs(spark, data_dir("odd")).feed.select(
        F.to_date("broker_ts")).distinct().collect()}


def test_runs_share_the_counts_of_their_days(spark, monkeypatch):
    """Made-up points of two days: a run over both has the mean of all points, not of the days' means."""
    rows = facts.fact_rows(enriched_rows(spark, [(1, "2026-03-01 10:00:00", ["a"], D1), (2, "2026-03-01 11:00:00", ["a"], D1),
                                                 (3, "2026-03-02 10:00:00", ["A"], D2)]), "run_date")
    rows = rows.withColumn("lat", F.when(F.col("lat").isNotNull(), F.col("id") * 0.5))
    panel_list = [panels.Panel("count", "sentiments", "count", None, None, None),
                  panels.Panel("tags", "hashtags", "terms", "hashtags", 5, None),
                  panels.Panel("map", "locations", "geohash_grid", None, None, 1)]
    kept, stored = [], panels.session.stored
    monkeypatch.setattr(panels.session, "stored", lambda df, name: kept.append(df) or stored(df, name))
    counting = F.when(F.col("run_date") == F.lit(D1), F.array(F.lit(D1), F.lit(D2))).otherwise(F.array(F.lit(D2)))
    got = panels.dashboards(panel_list, rows, [D1, D2], "run_date", ["run_date"], counting).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        (D1, "count", None, 2, None, None), (D1, "tags", "a", 2, None, None), (D1, "map", "s", 2, 0.75, 2.0),
        (D2, "count", None, 3, None, None), (D2, "tags", "a", 3, None, None), (D2, "map", "s", 3, 1.0, 2.0)], key=str)
    # Rows are counted before anything is repeated for the runs (a plan lists its last step first).
    plan = kept[0]._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan[plan.index("explode("):plan.index("inline(")]


def test_backfill_empties_dates_that_lost_their_posts(spark, scratch):
    inputs = Inputs(spark, data_dir("odd"))
    backfill.backfill(inputs, f"{scratch}/facts")
    before = {tuple(row) for row in backfill.date_counts(spark, f"{scratch}/facts").collect()}
    lost = dt.date(2026, 3, 13)
    inputs.feed = inputs.feed.where(~F.col("payload").startswith('{"created_at": "Fri Mar 13'))
    assert any(row[1] == lost for row in before)
    gone = {row for row in before if row[1] == lost}
    backfill.backfill(inputs, f"{scratch}/facts", ["2026-03-13", "2026-03-14"])
    after = {tuple(row) for row in backfill.date_counts(spark, f"{scratch}/facts").collect()}
    assert before - after == gone and not after - before


def test_stored_tables_grow_and_merge(spark, scratch):
    folder = data_dir("odd")
    once = queries.write_hashtags(spark, folder, scratch).count()
    assert queries.write_hashtags(spark, folder, scratch).count() == 2 * once
    for job in (queries.upsert_author_profiles, queries.migrate_index_export):
        first = normalized_rows(spark_frame(job(spark, folder, f"{scratch}/{job.__name__}")))
        assert normalized_rows(spark_frame(job(spark, folder, f"{scratch}/{job.__name__}"))) == first
