"""Every job that has expected-result SQL agrees with it, on regular and on odd data.

The odd tables hold NULLs, repeated rows and repeated keys.
"""

import pytest

from threadsieve import jobs
from threadsieve.functions import cleaning_sql as cs
from threadsieve.operators import analysis_sql as an
from threadsieve.operators import changes_sql as ch
from threadsieve.operators import documents_sql as dc
from threadsieve.operators import filters_sql as fl
from threadsieve.plans import search_sql as se

from .sqlcheck import assert_same, duck

CASES = [
    (jobs.post_documents, dc.POST_DOCUMENTS),
    (jobs.blog_entry_documents, dc.BLOG_ENTRY_DOCUMENTS),
    (jobs.blog_comment_documents, dc.BLOG_COMMENT_DOCUMENTS),
    (jobs.group_message_documents, dc.GROUP_MESSAGE_DOCUMENTS),
    (jobs.social_group_documents, dc.SOCIAL_GROUP_DOCUMENTS),
    (jobs.visitor_message_documents, dc.VISITOR_MESSAGE_DOCUMENTS),
    (jobs.forum_documents, dc.FORUM_DOCUMENTS),
    (jobs.searchable_documents, dc.SEARCHABLE_DOCUMENTS),
    (jobs.distinct_posts, dc.DISTINCT_POSTS),
    (jobs.tag_lists, dc.TAG_LISTS),
    (jobs.tagged_item_classes, dc.TAGGED_ITEM_CLASSES),
    (jobs.post_attributes, dc.POST_ATTRIBUTES),
    (jobs.post_keys, dc.POST_KEYS),
    (jobs.thread_prefix_hashes, dc.THREAD_PREFIX_HASHES),
    (jobs.ranged_post_scan, dc.DISTINCT_POST_ROWS),
    (jobs.posts_without_literals, cs.POSTS_WITHOUT_LITERALS),
    (jobs.posts_without_quotes, cs.POSTS_WITHOUT_QUOTES),
    (jobs.posts_without_markup, cs.POSTS_WITHOUT_MARKUP),
    (jobs.posts_without_smilies, cs.POSTS_WITHOUT_SMILIES),
    (jobs.cleaned_posts, cs.CLEANED_POSTS),
    (jobs.posts_valid_utf8, cs.POSTS_VALID_UTF8),
    (jobs.normalized_thread_titles, cs.NORMALIZED_THREAD_TITLES),
    (jobs.tokenize_posts, an.POST_TOKENS),
    (jobs.post_field_lengths, an.POST_FIELD_LENGTHS),
    (jobs.post_tokens_without_stopwords, an.POST_TOKENS_WITHOUT_STOPWORDS),
    (jobs.posts_by_user, fl.POSTS_BY_USER),
    (jobs.posts_not_by_user, fl.POSTS_NOT_BY_USER),
    (jobs.posts_in_date_range, fl.POSTS_IN_DATE_RANGE),
    (jobs.posts_in_forums, fl.POSTS_IN_FORUMS),
    (jobs.posts_with_prefix, fl.POSTS_WITH_PREFIX),
    (jobs.documents_of_types, fl.DOCUMENTS_OF_TYPES),
    (jobs.live_posts, fl.LIVE_POSTS),
    (jobs.searchable_forum_posts, fl.SEARCHABLE_FORUM_POSTS),
    (jobs.thread_members, fl.THREAD_MEMBERS),
    (jobs.pending_changes, ch.PENDING_CHANGES),
    (jobs.thread_edit_fanout, ch.THREAD_EDIT_FANOUT),
    (jobs.thread_delete_fanout, ch.THREAD_DELETE_FANOUT),
    (jobs.blog_entry_keys, ch.BLOG_ENTRY_KEYS),
    (jobs.blog_comment_keys, ch.BLOG_COMMENT_KEYS),
    (jobs.discussion_message_keys, ch.DISCUSSION_MESSAGE_KEYS),
    (jobs.post_delta_documents, ch.POST_DELTA_DOCUMENTS),
    (jobs.post_kill_list, ch.POST_KILL_LIST),
    (jobs.live_post_view, ch.LIVE_POST_VIEW),
    (jobs.refresh_post_delta, ch.REFRESHED_POST_IDS),
    (jobs.high_water_marks, ch.HIGH_WATER_MARKS),
    (jobs.build_statistics, ch.BUILD_STATISTICS),
    (jobs.article_documents, dc.ARTICLE_DOCUMENTS),
    (jobs.refreshed_items, ch.CHANGED_ITEMS),
    (jobs.stream_changed_items, ch.CHANGED_ITEM_VERSIONS),
    (jobs.group_event_documents, ch.GROUP_EVENT_DOCUMENTS),
    (jobs.unfindable_items, se.UNFINDABLE_ITEMS),
    (jobs.member_posts, se.MEMBER_POSTS),
    (jobs.title_ordinals, se.TITLE_ORDINALS),
]


@pytest.fixture(scope="module")
def cons(sf001, odd):
    return {"sf0.01": (sf001, duck(sf001)), "odd": (odd, duck(odd))}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, cons, data, job, sql):
    folder, con = cons[data]
    assert_same(job(spark, folder), con, sql)
