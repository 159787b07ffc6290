"""Expected-result SQL (DuckDB dialect) for change capture, the delta and the kill list (cutoff 0)."""

from threadsieve.operators.documents_sql import ARTICLE_DOCUMENTS, FORUM_DOCUMENTS, POST_DOCUMENTS, SEARCHABLE_DOCUMENTS

PENDING_CHANGES = """
SELECT contenttypeid, primaryid, max(seq) AS last_seq FROM changelog
WHERE primaryid IS NOT NULL AND contenttypeid IN (1, 4, 6, 7, 8, 9, 10)
GROUP BY contenttypeid, primaryid HAVING max(seq) > 0
"""

_THREAD_EDITS = """
tev AS (SELECT DISTINCT primaryid AS threadid FROM changelog
        WHERE contenttypeid = 2 AND primaryid IS NOT NULL AND op NOT IN ('delete', 'merge')),
tch AS (SELECT p.postid FROM post p JOIN thread t ON p.threadid = t.threadid JOIN tev ON tev.threadid = t.threadid
        WHERE t.isdeleted = 1
        UNION SELECT t.firstpostid FROM thread t JOIN tev ON tev.threadid = t.threadid WHERE t.isdeleted <> 1)"""

_THREAD_DELETES = """
tdel AS (SELECT DISTINCT postid FROM post WHERE threadid IN
         (SELECT primaryid FROM changelog WHERE contenttypeid = 2 AND op = 'delete' AND primaryid IS NOT NULL))"""

THREAD_EDIT_FANOUT = f"WITH {_THREAD_EDITS} SELECT DISTINCT 1::BIGINT AS contenttypeid, postid AS primaryid FROM tch"
THREAD_DELETE_FANOUT = f"WITH {_THREAD_DELETES} SELECT 1::BIGINT AS contenttypeid, postid AS primaryid FROM tdel"

_PENDING = f"""
{_THREAD_EDITS},
{_THREAD_DELETES},
pending AS (SELECT primaryid FROM changelog WHERE contenttypeid = 1 AND primaryid IS NOT NULL AND seq > 0
            UNION SELECT postid FROM tch UNION SELECT postid FROM tdel),
docs AS ({POST_DOCUMENTS})"""

POST_DELTA_DOCUMENTS = f"""
WITH {_PENDING}
SELECT id, primaryid, groupid, keywordtext, grouptitle, visible FROM docs WHERE primaryid IN (SELECT primaryid FROM pending)
"""

POST_KILL_LIST = f"""
WITH {_PENDING}
SELECT DISTINCT primaryid * 64 + 1 AS id FROM pending WHERE primaryid <= (SELECT max(primaryid) FROM docs)
"""

LIVE_POST_VIEW = f"""
WITH {_PENDING},
kill AS (SELECT primaryid * 64 + 1 AS id FROM pending WHERE primaryid <= (SELECT max(primaryid) FROM docs)),
delta AS (SELECT id FROM docs WHERE primaryid IN (SELECT primaryid FROM pending))
SELECT id, false AS from_delta FROM docs WHERE id NOT IN (SELECT id FROM kill) AND id NOT IN (SELECT id FROM delta)
UNION ALL SELECT id, true AS from_delta FROM delta
"""

REFRESHED_POST_IDS = f"""
WITH {_PENDING},
kill AS (SELECT DISTINCT primaryid * 64 + 1 AS id FROM pending WHERE primaryid <= (SELECT max(primaryid) FROM docs)),
delta AS (SELECT id FROM docs WHERE primaryid IN (SELECT primaryid FROM pending)),
ids AS (SELECT id FROM kill UNION SELECT id FROM delta)
SELECT id, id IN (SELECT id FROM delta) AS in_delta, id IN (SELECT id FROM kill) AS killed FROM ids
"""

BLOG_ENTRY_KEYS = """
SELECT DISTINCT 8::BIGINT AS contenttypeid, b.firstblogtextid AS primaryid
FROM changelog c JOIN blog b ON c.primaryid = b.blogid WHERE c.contenttypeid = 8
"""

BLOG_COMMENT_KEYS = """
WITH affected AS (
  SELECT DISTINCT c.primaryid AS blogid, b.firstblogtextid FROM changelog c LEFT JOIN blog b ON c.primaryid = b.blogid
  WHERE c.contenttypeid = 8 AND c.primaryid IS NOT NULL AND (c.op = 'delete' OR b.state = 'deleted'))
SELECT DISTINCT 9::BIGINT AS contenttypeid, bt.blogtextid AS primaryid
FROM blog_text bt JOIN affected a ON bt.blogid = a.blogid
WHERE a.firstblogtextid IS NULL OR bt.blogtextid <> a.firstblogtextid
"""

DISCUSSION_MESSAGE_KEYS = """
SELECT DISTINCT 4::BIGINT AS contenttypeid, gmid AS primaryid FROM groupmessage
WHERE gmid IN (SELECT primaryid FROM changelog WHERE contenttypeid = 4 AND primaryid IS NOT NULL)
   OR discussionid IN (SELECT primaryid FROM changelog WHERE contenttypeid = 5 AND primaryid IS NOT NULL)
"""

HIGH_WATER_MARKS = f"SELECT contenttypeid, max(primaryid) AS maxprimaryid FROM ({SEARCHABLE_DOCUMENTS}) GROUP BY 1"

BUILD_STATISTICS = f"""
SELECT contenttypeid, count(*) AS documents FROM (
  SELECT contenttypeid FROM ({SEARCHABLE_DOCUMENTS}) UNION ALL SELECT contenttypeid FROM ({FORUM_DOCUMENTS}))
GROUP BY 1
"""

_CHANGES = f"""
docs AS (SELECT id, contenttypeid, primaryid, groupid, grouptitle, keywordtext FROM ({SEARCHABLE_DOCUMENTS})
         UNION ALL SELECT id, contenttypeid, primaryid, groupid, grouptitle, keywordtext FROM ({ARTICLE_DOCUMENTS})),
ev AS (SELECT * FROM reindexlog WHERE primaryid IS NOT NULL AND seq > 0),
edited AS (SELECT primaryid AS threadid, seq FROM ev WHERE contenttypeid = 2 AND op NOT IN ('delete', 'merge')
           UNION ALL SELECT survivorid, seq FROM ev WHERE contenttypeid = 2 AND op = 'merge'),
touched AS (
  SELECT contenttypeid, primaryid, seq FROM ev WHERE contenttypeid IN (1, 4, 6, 7, 9, 10)
  UNION ALL SELECT 1, p.postid, ev.seq FROM ev JOIN post p ON p.threadid = ev.primaryid
            WHERE ev.contenttypeid = 2 AND ev.op IN ('delete', 'merge')
  UNION ALL SELECT 1, p.postid, e.seq FROM edited e JOIN thread t ON t.threadid = e.threadid
            JOIN post p ON p.threadid = t.threadid WHERE t.isdeleted = 1
  UNION ALL SELECT 1, t.firstpostid, e.seq FROM edited e JOIN thread t ON t.threadid = e.threadid WHERE t.isdeleted <> 1
  UNION ALL SELECT 4, m.gmid, ev.seq FROM ev JOIN groupmessage m ON m.discussionid = ev.primaryid WHERE ev.contenttypeid = 5
  UNION ALL SELECT 8, b.firstblogtextid, ev.seq FROM ev JOIN blog b ON b.blogid = ev.primaryid WHERE ev.contenttypeid = 8
  UNION ALL SELECT 9, bt.blogtextid, ev.seq FROM ev LEFT JOIN blog b ON b.blogid = ev.primaryid
            JOIN blog_text bt ON bt.blogid = ev.primaryid
            WHERE ev.contenttypeid = 8 AND (ev.op = 'delete' OR b.state = 'deleted')
              AND (b.firstblogtextid IS NULL OR bt.blogtextid <> b.firstblogtextid)),
dirty AS (SELECT contenttypeid, primaryid, max(seq) AS version FROM touched GROUP BY ALL),
marks AS (SELECT contenttypeid, max(primaryid) AS mark FROM docs GROUP BY 1),
changed AS (SELECT t.primaryid * 64 + t.contenttypeid AS id, t.contenttypeid::BIGINT AS contenttypeid, t.version, docs.id IS NOT NULL AS in_delta,
                   coalesce(t.primaryid <= marks.mark, false) AS killed, docs.groupid, docs.grouptitle, docs.keywordtext
            FROM dirty t LEFT JOIN marks USING (contenttypeid) LEFT JOIN docs ON docs.id = t.primaryid * 64 + t.contenttypeid)"""

CHANGED_ITEMS = f"WITH {_CHANGES} SELECT * EXCLUDE (version) FROM changed WHERE in_delta OR killed"
CHANGED_ITEM_VERSIONS = f"WITH {_CHANGES} SELECT * FROM changed WHERE in_delta OR killed"

GROUP_EVENT_DOCUMENTS = f"""
WITH ev AS (SELECT * FROM reindexlog WHERE primaryid IS NOT NULL AND contenttypeid IN (2, 5, 8)),
named AS (SELECT contenttypeid AS kind, primaryid AS groupid, op IN ('delete', 'merge') AS ended FROM ev
          UNION ALL SELECT contenttypeid, survivorid, false FROM ev WHERE op = 'merge' AND survivorid IS NOT NULL),
touched AS (SELECT kind, groupid, bool_or(ended) AS ended FROM named GROUP BY ALL)
SELECT d.id, d.contenttypeid, d.groupid, t.ended FROM ({SEARCHABLE_DOCUMENTS}) d
JOIN touched t ON t.groupid = d.groupid AND t.kind = CASE d.contenttypeid WHEN 1 THEN 2 WHEN 4 THEN 5 WHEN 8 THEN 8 WHEN 9 THEN 8 END
WHERE t.ended OR d.isfirst
"""
