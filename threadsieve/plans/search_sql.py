"""Expected-result SQL (DuckDB dialect) for the searches that need no stemming."""

from threadsieve.functions.cleaning_sql import clean_sql
from threadsieve.operators.documents_sql import ARTICLE_DOCUMENTS, POST_DOCUMENTS, SEARCHABLE_DOCUMENTS

MEMBER_POSTS = f"""
SELECT row_number() OVER (ORDER BY dateline DESC NULLS LAST, id) AS rank, id, groupid
FROM ({POST_DOCUMENTS}) WHERE NOT deleted AND userid = 1
ORDER BY rank LIMIT 50000
"""

TITLE_ORDINALS = f"""
WITH d AS (SELECT id, encode(coalesce(grouptitlesort, '')) AS v FROM ({POST_DOCUMENTS}))
SELECT id, dense_rank() OVER (ORDER BY v) AS ordinal FROM d
"""

UNFINDABLE_ITEMS = f"""
WITH docs AS (SELECT id, contenttypeid, primaryid, groupparentid, keywordtext FROM ({SEARCHABLE_DOCUMENTS})
              UNION ALL SELECT id, contenttypeid, primaryid, groupparentid, keywordtext FROM ({ARTICLE_DOCUMENTS})),
kept AS (SELECT DISTINCT postid AS primaryid, 1 AS contenttypeid FROM post
         UNION SELECT gmid, 4 FROM groupmessage UNION SELECT groupid, 6 FROM socialgroup UNION SELECT contentid, 10 FROM cmsarticle
         UNION SELECT blogtextid, 9 FROM blog_text WHERE blogtextid NOT IN (SELECT primaryid FROM docs WHERE contenttypeid = 8)),
judged AS (
  SELECT d.id, d.contenttypeid, d.primaryid,
         CASE WHEN f.options & 16384 = 0 THEN 'forum'
              WHEN coalesce(len(regexp_extract_all(translate(lower({clean_sql('d.keywordtext')}), 'ё-' || chr(173), 'е'), '[0-9_a-zа-я]+')), 0) = 0
              THEN 'no_words' END AS reason
  FROM docs d LEFT JOIN forum f ON d.contenttypeid = 1 AND f.forumid * 64 + 1 = d.groupparentid)
SELECT primaryid * 64 + contenttypeid AS id, contenttypeid::BIGINT AS contenttypeid, primaryid, 'orphan' AS reason
FROM kept WHERE primaryid * 64 + contenttypeid NOT IN (SELECT id FROM docs)
UNION ALL SELECT * FROM judged WHERE reason IS NOT NULL
"""
