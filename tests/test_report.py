"""The build report adds up, whatever the ranges."""

from collections import Counter

import pytest

from threadsieve import jobs
from threadsieve.operators.analysis import build_postings
from threadsieve.plans.report import build_report
from threadsieve.sources.tables import ForumTables


@pytest.mark.parametrize("step", [1000, 7])
def test_report_adds_up(spark, tiny, tmp_path, step):
    tables = ForumTables(spark, tiny)
    report, times = build_report(tables, str(tmp_path), step)
    rows = report.collect()
    totals = {name: Counter() for name in ("source_rows", "documents", "postings")}
    for r in rows:
        for name, total in totals.items():
            total[r["contenttypeid"]] += r[name]
    posts = tables.post.select("postid").collect()
    first = min(r[0] for r in posts)
    ranges = Counter(first + (r[0] - first) // step * step for r in posts)
    assert {r["first_key"]: r["source_rows"] for r in rows if r["contenttypeid"] == 1} == ranges
    assert totals["source_rows"][9] == totals["source_rows"][8] == tables.blog_text.count()
    built = {r["contenttypeid"]: r["documents"] for r in jobs.build_statistics(spark, tiny).collect()}
    assert {t: n for t, n in totals["documents"].items() if t != 10 and n} == built
    assert totals["postings"][1] == build_postings(jobs.post_documents(spark, tiny)).count()
    assert {r["contenttypeid"]: r["documents"] for r in times.collect()} == dict(totals["documents"]) and times.where("seconds <= 0").isEmpty()
