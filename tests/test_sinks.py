"""Single-file sinks: one part file, rows in order, the written rows are the returned rows."""

from __future__ import annotations

import csv
import glob
import os

from cinestat.plans import jobs, revenue


def _parts(folder, pattern):
    return sorted(glob.glob(os.path.join(folder, pattern)))


def test_export_yearly_revenue_writes_one_headerless_ordered_csv(spark, scratch, small_dir):
    target = os.path.join(scratch, "yearly")
    returned = revenue.export_yearly_revenue_csv(spark, small_dir, target=target).collect()
    parts = _parts(target, "part-*.csv")
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as handle:
        rows = [(int(a), float(b)) for a, b in csv.reader(handle)]
    assert rows == [(r.release_year, r.avg_revenue) for r in returned]
    assert [r[0] for r in rows] == sorted(r[0] for r in rows)


def test_profit_text_job_writes_one_tuple_line_per_row(spark, scratch, small_dir):
    target = os.path.join(scratch, "profit")
    returned = jobs.q1_profit_text_job(spark, small_dir, target=target).collect()
    parts = _parts(target, "part-*")
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as handle:
        lines = handle.read().splitlines()
    assert lines == [f"({r.release_year}, {r.profit})" for r in returned]


def test_popular_text_job_nests_id_and_name(spark, scratch):
    target = os.path.join(scratch, "popular")
    returned = jobs.q4_most_popular_text_job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), target=target)
    rows = returned.collect()
    with open(_parts(target, "part-*")[0], encoding="utf-8") as handle:
        lines = handle.read().splitlines()
    assert lines == [str((r.release_year, (r.movie_id, r.movie_name))) for r in rows]


def test_join_jobs_keep_the_smallest_rows_and_agree(spark, scratch, small_dir):
    a = jobs.broadcast_join_job(spark, small_dir, k=7, target=os.path.join(scratch, "b")).collect()
    b = jobs.repartition_join_job(spark, small_dir, k=7, target=os.path.join(scratch, "r")).collect()
    assert a == b
    assert len(a) == 7
    full = jobs.broadcast_join_job(spark, small_dir, target=os.path.join(scratch, "all")).collect()
    assert a == full[:7]


def test_mean_text_job_prints_means_like_python_tuples(spark, scratch):
    target = os.path.join(scratch, "means")
    rows = jobs.q5_avg_revenue_text_job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), target=target)
    with open(_parts(target, "part-*")[0], encoding="utf-8") as handle:
        lines = handle.read().splitlines()
    assert lines == [str((r.release_year, r.avg_revenue)) for r in rows.collect()]


def test_plain_float_text_matches_python_repr(spark):
    import random

    from cinestat.functions.formatting import plain_float_text

    rng = random.Random(5)
    values = [0.5, 3.5, 12.0, 71241256.65, 2.8e9, 1e-4, 1.5e-4, 123456789012345.6, -3.25, 3.8701923076923075]
    values += [rng.randint(1, 10**12) / rng.randint(1, 10**5) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for row in df.select("x", plain_float_text("x").alias("text")).collect():
        assert row.text == repr(row.x)


def test_join_job_lines_read_back_as_python_tuples(spark, scratch, small_dir):
    import ast

    target = os.path.join(scratch, "join")
    rows = jobs.broadcast_join_job(spark, small_dir, target=target).collect()
    with open(_parts(target, "part-*")[0], encoding="utf-8") as handle:
        parsed = [ast.literal_eval(line) for line in handle.read().splitlines()]
    assert parsed == [(r.dep_name, (r.emp_id, r.emp_name)) for r in rows]
