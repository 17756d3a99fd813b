"""Ad hoc SQL over registered views, and approximate distinct counts."""

from __future__ import annotations

import pytest

from feedyard.plans import adhoc
from feedyard.plans import dashboard as d
from tests.helpers import assert_same_rows, duck_rows


def test_example_question_matches_sql(spark, medium):
    assert_same_rows(adhoc.adhoc_sql(spark, medium), medium, adhoc.ADHOC_SQL_SQL)


@pytest.fixture(scope="module")
def published(spark, medium, scratch):
    out = f"{scratch}/published"
    adhoc.publish_views(spark, medium, out)
    return out


def test_views_do_not_touch_the_callers_session(spark, published):
    spark.createDataFrame([(1,)], "x int").createOrReplaceTempView("events")
    rows = adhoc.run_sql(spark, published, "SELECT count(*) AS n FROM venues").collect()
    assert rows[0].n > 0
    assert spark.table("events").columns == ["x"]
    spark.catalog.dropTempView("events")


def test_any_statement_over_message_tables(spark, medium, published):
    sql = "SELECT count(*) AS n FROM events e WHERE e.status = 'cancelled'"
    got = adhoc.run_sql(spark, published, sql).collect()[0].n
    archive = duck_rows(medium, "SELECT count(*) FROM event_messages WHERE id IS NOT NULL AND status = 'cancelled'")
    assert got >= next(iter(archive))[0]


def test_published_current_tables_match_jobs(spark, medium, published):
    from feedyard.plans import current as c

    assert_same_rows(spark.read.parquet(f"{published}/current_groups"), medium, c.CURRENT_GROUPS_SQL)
    assert_same_rows(spark.read.parquet(f"{published}/current_events"), medium, c.CURRENT_EVENTS_SQL)


def test_estimates_within_five_percent(spark, data_root):
    for sf in ("sf0.001", "sf0.01", "sf0.1"):
        root = f"{data_root}/{sf}"
        exact = duck_rows(root, "SELECT count(DISTINCT id) FROM event_messages WHERE id IS NOT NULL")
        (want,) = next(iter(exact))
        got = d.approx_unique_events(spark, root).collect()[0][0]
        assert abs(got - want) <= 0.05 * want
        if want < 16384:
            assert got == want


def test_estimates_per_category(spark, medium):
    exact = {
        row[0]: (row[1], row[2])
        for row in duck_rows(
            medium,
            'SELECT "group".category.name, count(DISTINCT id), count(*) FROM event_messages '
            "WHERE id IS NOT NULL GROUP BY 1",
        )
    }
    got = {r.category_name: (r.approx_events, r.messages) for r in d.approx_unique_events_by_category(spark, medium).collect()}
    assert got.keys() == exact.keys()
    for name, (approx, messages) in got.items():
        distinct, total = exact[name]
        assert messages == total
        assert approx == distinct if distinct < 16384 else abs(approx - distinct) <= 0.05 * distinct


def test_estimate_ignores_order_repeats_and_partitioning(spark):
    from pyspark.sql import functions as F

    from feedyard.operators.totals import approx_unique_events

    for n in (80, 5000, 60000):
        ids = spark.range(0, n).select((F.col("id") * 7919 % 1000003).cast("string").alias("id"))
        doubled = ids.unionByName(ids.limit(n // 3))
        seen = {
            approx_unique_events(df.repartition(parts)).first()[0]
            for parts in (1, 3, 8, 17)
            for df in (ids, doubled, ids.orderBy(F.desc("id")))
        }
        assert len(seen) == 1
        (estimate,) = seen
        assert abs(estimate - n) <= 0.05 * n and (n >= 16384 or estimate == n)


def test_empty_string_is_an_id(spark):
    from feedyard.operators.totals import approx_unique_events

    # Made-up ids: the empty string, a space and repeats.
    ids = spark.createDataFrame([("",), (" ",), ("",), ("a",), (None,)], "id string")
    assert approx_unique_events(ids).first()[0] == 3
