"""Expected-result SQL (DuckDB dialect) for the document builders, used to test them.

Each constant is a query over the source tables registered as views under
their own names, returning the same columns as the Spark builder.
"""

from threadsieve.functions.crc_sql import crc32_sql

POST_DOCUMENTS = f"""
WITH p AS (SELECT DISTINCT ON (postid) * FROM post),
tags AS (SELECT contentid, list_sort(list(DISTINCT tagid)) AS taglist
         FROM tagcontent WHERE contenttypeid = 2 GROUP BY contentid)
SELECT p.postid * 64 + 1 AS id, 1::BIGINT AS contenttypeid, p.postid AS primaryid, p.threadid AS groupid,
       p.dateline, t.lastpost AS groupdateline, p.userid, t.postuserid AS groupuserid,
       lower(t.title) AS grouptitle,
       lower(coalesce(p.title, '') || ' ' || coalesce(p.pagetext, '')) AS keywordtext,
       tags.taglist, {crc32_sql('t.prefixid')} AS prefixcrc, p.visible, t.replycount,
       CASE WHEN t.views <= t.replycount THEN t.replycount + 1 ELSE t.views END AS views,
       t.dateline AS groupstart, t.visible AS groupvisible, t.open AS groupopen,
       t.forumid * 64 + 1 AS groupparentid, false AS deleted, p.parentid = 0 AS isfirst,
       t.title AS grouptitlesort, p.username AS usernamesort, lower(t.postusername) AS groupusernamesort
FROM p JOIN thread t ON p.threadid = t.threadid LEFT JOIN tags ON tags.contentid = p.threadid
"""

_BLOG_TAGS = """blog_tags AS (SELECT contentid, list_sort(list(DISTINCT tagid)) AS taglist
              FROM tagcontent WHERE contenttypeid = 8 GROUP BY contentid)"""

BLOG_ENTRY_DOCUMENTS = f"""
WITH {_BLOG_TAGS}
SELECT bt.blogtextid * 64 + 8 AS id, 8::BIGINT AS contenttypeid, bt.blogtextid AS primaryid, b.blogid AS groupid,
       bt.dateline, b.lastcomment AS groupdateline, bt.bloguserid AS userid, bt.bloguserid AS groupuserid,
       lower(bt.title) AS grouptitle, lower(bt.pagetext) AS keywordtext, blog_tags.taglist,
       CASE WHEN bt.state = 'visible' THEN 1 ELSE 0 END::BIGINT AS visible, b.userid * 64 + 8 AS groupparentid,
       false AS deleted, true AS isfirst, bt.title AS grouptitlesort, bt.username AS usernamesort,
       bt.username AS groupusernamesort
FROM blog_text bt JOIN blog b ON bt.blogtextid = b.firstblogtextid
LEFT JOIN blog_tags ON blog_tags.contentid = b.blogid
"""

BLOG_COMMENT_DOCUMENTS = f"""
WITH {_BLOG_TAGS}
SELECT bt.blogtextid * 64 + 9 AS id, 9::BIGINT AS contenttypeid, bt.blogtextid AS primaryid, bt.blogid AS groupid,
       bt.dateline, b.lastcomment AS groupdateline, bt.bloguserid AS userid, bt.bloguserid AS groupuserid,
       lower(b.title) AS grouptitle, lower(bt.pagetext) AS keywordtext, blog_tags.taglist,
       CASE WHEN bt.state = 'visible' THEN 1 ELSE 0 END::BIGINT AS visible, b.userid * 64 + 9 AS groupparentid,
       false AS deleted, false AS isfirst, b.title AS grouptitlesort, bt.username AS usernamesort,
       bt.username AS groupusernamesort
FROM blog_text bt JOIN blog b ON bt.blogid = b.blogid AND bt.blogtextid <> b.firstblogtextid
LEFT JOIN blog_tags ON blog_tags.contentid = b.blogid
"""

GROUP_MESSAGE_DOCUMENTS = """
SELECT m.gmid * 64 + 4 AS id, 4::BIGINT AS contenttypeid, m.gmid AS primaryid, d.discussionid AS groupid,
       m.dateline, m.dateline AS groupdateline, m.postuserid AS userid, f.postuserid AS groupuserid,
       lower(f.title) AS grouptitle, lower(m.pagetext) AS keywordtext, NULL::BIGINT[] AS taglist,
       CASE WHEN m.state = 'visible' THEN 1 ELSE 0 END::BIGINT AS visible, d.groupid * 64 + 4 AS groupparentid,
       false AS deleted, m.gmid = d.firstpostid AS isfirst, f.title AS grouptitlesort,
       m.postusername AS usernamesort, f.postusername AS groupusernamesort
FROM groupmessage m JOIN discussion d ON m.discussionid = d.discussionid
JOIN groupmessage f ON f.gmid = d.firstpostid
"""

SOCIAL_GROUP_DOCUMENTS = """
SELECT g.groupid * 64 + 6 AS id, 6::BIGINT AS contenttypeid, g.groupid AS primaryid, g.groupid AS groupid,
       g.dateline, g.lastpost AS groupdateline, g.creatoruserid AS userid, NULL::BIGINT AS groupuserid,
       lower(g.name) AS grouptitle, lower(g.description) AS keywordtext,
       CASE WHEN g.visible > 0 THEN 1 ELSE 0 END::BIGINT AS visible,
       g.socialgroupcategoryid * 64 + 6 AS groupparentid, false AS deleted, false AS isfirst,
       g.name AS grouptitlesort, u.username AS usernamesort, u.username AS groupusernamesort,
       g.members, g.discussions, g.visible AS messages, g.picturecount AS pictures, g.socialgroupcategoryid
FROM socialgroup g JOIN forumuser u ON g.creatoruserid = u.userid
"""

VISITOR_MESSAGE_DOCUMENTS = """
SELECT v.vmid * 64 + 7 AS id, 7::BIGINT AS contenttypeid, v.vmid AS primaryid, v.vmid AS groupid,
       v.dateline, v.dateline AS groupdateline, v.postuserid AS userid, NULL::BIGINT AS groupuserid,
       lower(v.title) AS grouptitle, lower(v.pagetext) AS keywordtext,
       CASE WHEN v.state = 'visible' THEN 1 ELSE 0 END::BIGINT AS visible, 0::BIGINT AS groupparentid,
       false AS deleted, true AS isfirst, v.title AS grouptitlesort, v.postusername AS usernamesort,
       v.postusername AS groupusernamesort
FROM (SELECT DISTINCT ON (vmid) * FROM visitormessage) v
"""

FORUM_DOCUMENTS = """
SELECT forumid * 64 + 3 AS id, 3::BIGINT AS contenttypeid, forumid AS primaryid, forumid AS groupid,
       lastpost AS dateline, lastpost AS groupdateline, 0::BIGINT AS userid, lower(title) AS grouptitle,
       lower(description) AS keywordtext, CASE WHEN displayorder > 0 THEN 1 ELSE 0 END::BIGINT AS visible,
       0::BIGINT AS groupparentid, 0::BIGINT AS defaultuserid, threadcount, replycount
FROM forum
"""

SEARCHABLE_DOCUMENTS = f"""
SELECT * FROM ({POST_DOCUMENTS})
UNION ALL BY NAME SELECT * FROM ({BLOG_ENTRY_DOCUMENTS})
UNION ALL BY NAME SELECT * FROM ({BLOG_COMMENT_DOCUMENTS})
UNION ALL BY NAME SELECT * FROM ({GROUP_MESSAGE_DOCUMENTS})
UNION ALL BY NAME SELECT * FROM ({SOCIAL_GROUP_DOCUMENTS})
UNION ALL BY NAME SELECT * FROM ({VISITOR_MESSAGE_DOCUMENTS})
"""

DISTINCT_POSTS = "SELECT DISTINCT ON (postid) * FROM post"

TAG_LISTS = """
SELECT contenttypeid, contentid, list_sort(list(DISTINCT tagid)) AS tags,
       array_to_string(list_sort(list(DISTINCT tagid)), ' ') AS tagstring
FROM tagcontent WHERE contentid IS NOT NULL AND tagid IS NOT NULL GROUP BY contenttypeid, contentid
"""

TAGGED_ITEM_CLASSES = """
SELECT DISTINCT contenttypeid, contentid,
       CASE contenttypeid WHEN 1 THEN 'Post' WHEN 2 THEN 'Thread' WHEN 3 THEN 'Forum'
            WHEN 4 THEN 'SocialGroupMessage' WHEN 5 THEN 'SocialGroupDiscussion' WHEN 6 THEN 'SocialGroup'
            WHEN 7 THEN 'VisitorMessage' WHEN 8 THEN 'BlogEntry' WHEN 9 THEN 'BlogComment'
            WHEN 10 THEN 'Article' END AS class
FROM tagcontent
"""

POST_ATTRIBUTES = """
SELECT p.postid, CASE WHEN t.views <= t.replycount THEN t.replycount + 1 ELSE t.views END AS views,
       p.parentid = 0 AS isfirst, lower(coalesce(p.title, '') || ' ' || coalesce(p.pagetext, '')) AS keywordtext,
       t.visible AS groupvisible, t.isdeleted = 0 AS live
FROM (SELECT DISTINCT ON (postid) * FROM post) p JOIN thread t ON p.threadid = t.threadid
"""

POST_KEYS = """
SELECT postid, postid * 64 + 1 AS docid, threadid * 64 + 1 AS threadkey,
       (postid * 64 + 1) // 64 AS unpacked_id, ((postid * 64 + 1) % 64 + 64) % 64 AS unpacked_type
FROM (SELECT DISTINCT postid, threadid FROM post)
"""

THREAD_PREFIX_HASHES = f"SELECT threadid, prefixid, {crc32_sql('prefixid')} AS prefixcrc FROM thread"

DISTINCT_POST_ROWS = "SELECT * FROM post"

ARTICLE_DOCUMENTS = """
WITH n AS (SELECT DISTINCT ON (contentid) * FROM cmsnode WHERE contenttypeid = 10 ORDER BY contentid, nodeid DESC),
tags AS (SELECT contentid, list_sort(list(DISTINCT tagid)) AS taglist
         FROM tagcontent WHERE contenttypeid = 10 GROUP BY contentid)
SELECT a.contentid * 64 + 10 AS id, 10::BIGINT AS contenttypeid, a.contentid AS primaryid, a.contentid AS groupid,
       n.publishdate AS dateline, n.publishdate AS groupdateline, n.userid, NULL::BIGINT AS groupuserid,
       lower(n.title) AS grouptitle, lower(a.pagetext) AS keywordtext, tags.taglist, 1::BIGINT AS visible,
       0::BIGINT AS groupparentid, false AS deleted, true AS isfirst, n.title AS grouptitlesort,
       u.username AS usernamesort, u.username AS groupusernamesort
FROM cmsarticle a JOIN n ON n.contentid = a.contentid LEFT JOIN forumuser u ON u.userid = n.userid
LEFT JOIN tags ON tags.contentid = a.contentid
"""
