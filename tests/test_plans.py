"""Plan checks: filters reach the scans, per-group limits run before shuffles, Python stays vectorised."""

import re

import pytest

from threadsieve import jobs
from threadsieve.plans import index as ix
from threadsieve.plans.search import _index_hits, open_index
from threadsieve.sources.tables import ForumTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_index_search_prunes_types_and_pushes_terms(spark, tiny, tmp_path):
    root = str(tmp_path / "index")
    ix.rebuild_main(ForumTables(spark, tiny), root)
    plan = _plan(_index_hits(open_index(spark, root), ["router", "firmwar"], "keywordtext", [1, 8], False))
    partition_filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "contenttypeid" in partition_filters and "IN (1,8)" in partition_filters
    assert "In(term, [firmwar,router])" in plan
    assert "EqualTo(field,keywordtext)" in plan


def test_similar_threads_limits_groups_before_the_shuffle(spark, tiny):
    plan = _plan(jobs.similar_threads_for_all(spark, tiny))
    assert "WindowGroupLimit" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("job", [jobs.post_relevance, jobs.top_threads, jobs.post_postings, jobs.search_everything,
                                 jobs.similar_threads_for_all, jobs.post_keyword_stats])
def test_python_runs_only_vectorised(spark, tiny, job):
    plan = _plan(job(spark, tiny))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan


@pytest.mark.parametrize("job", [jobs.post_documents, jobs.blog_entry_documents, jobs.blog_comment_documents,
                                 jobs.group_message_documents])
def test_document_joins_hash_the_attributes_and_stream_the_texts(spark, tiny, job):
    plan = _plan(job(spark, tiny).select("id", "keywordtext", "grouptitle"))
    joins = [line for line in plan.splitlines() if "ShuffledHashJoin" in line]
    assert len(joins) == 1 and "BuildRight" in joins[0]


@pytest.mark.parametrize("job", [jobs.post_field_lengths, jobs.posts_matching_any])
def test_texts_are_cleaned_and_split_once_per_scan(spark, tiny, job):
    steps = _plan(job(spark, tiny)).splitlines()
    assert sum("regexp_extract_all(" in step for step in steps) == sum("[quote(" in step for step in steps) == 1


def test_post_texts_are_shuffled_once_and_huge_threads_dealt_over_tasks(spark, tiny):
    plan = _plan(jobs.post_documents(spark, tiny).select("id", "keywordtext", "grouptitle"))
    shuffles = re.findall(r"Exchange hashpartitioning\((\w+)#\w+, (\w+)", plan)
    assert shuffles.count(("threadid", "part")) == 2 and "hashpartitioning(postid#" not in plan


@pytest.mark.parametrize("job", [jobs.posts_matching_any, jobs.posts_matching_any_field])
def test_matching_reads_post_texts_once(spark, tiny, job):
    assert sum("FileScan" in step and "pagetext" in step for step in _plan(job(spark, tiny)).splitlines()) == 1


def test_relevance_analyses_texts_once_for_lengths_and_matches(spark, tiny):
    assert "[quote(" not in _plan(jobs.post_relevance(spark, tiny))


def test_folding_makes_no_string_of_every_character(spark, tiny):
    assert "translate(" not in _plan(jobs.tokenize_posts(spark, tiny))


def test_exception_phrases_are_searched_in_one_pass(spark, tiny):
    steps = _plan(jobs.tokenize_posts_with_exceptions(spark, tiny))
    assert "split(regexp_replace(" in steps and "zip_with" not in steps
