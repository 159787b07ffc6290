"""Expected-result SQL (DuckDB dialect) for the attribute filters over post documents, default parameters."""

from threadsieve.operators.documents_sql import POST_DOCUMENTS, SEARCHABLE_DOCUMENTS

_DOCS = f"WITH docs AS ({POST_DOCUMENTS}) "

POSTS_BY_USER = _DOCS + "SELECT id FROM docs WHERE userid IN (1, 0)"
POSTS_NOT_BY_USER = _DOCS + "SELECT id FROM docs WHERE userid IS NULL OR userid NOT IN (1, 0)"
POSTS_IN_DATE_RANGE = _DOCS + "SELECT id FROM docs WHERE dateline BETWEEN 1609459200 AND 1640995199"
POSTS_IN_FORUMS = _DOCS + "SELECT id FROM docs WHERE groupparentid IN (3 * 64 + 1, 5 * 64 + 1)"
# CRC-32 of 'sale' and 'wanted'.
POSTS_WITH_PREFIX = _DOCS + "SELECT id FROM docs WHERE prefixcrc IN (3846946821, 3655579704)"
DOCUMENTS_OF_TYPES = f"SELECT id FROM ({SEARCHABLE_DOCUMENTS}) WHERE contenttypeid IN (1, 8)"
LIVE_POSTS = _DOCS + "SELECT id FROM docs WHERE NOT deleted"
SEARCHABLE_FORUM_POSTS = _DOCS + """
SELECT id FROM docs
WHERE groupparentid // 64 NOT IN (7)
  AND groupparentid // 64 NOT IN (SELECT forumid FROM forum WHERE options & 16384 = 0)
"""
THREAD_MEMBERS = _DOCS + """
SELECT id, groupid FROM docs
WHERE groupid IN (SELECT threadid FROM thread WHERE isdeleted = 1 OR threadid = 1)
"""
