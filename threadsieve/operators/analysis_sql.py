"""Expected-result SQL (DuckDB dialect) for tokenising, field lengths and stopwords (no stemming)."""

from threadsieve.functions.cleaning_sql import clean_sql
from threadsieve.operators.documents_sql import POST_DOCUMENTS

FIELD_TEXT = f"""
WITH docs AS ({POST_DOCUMENTS}),
f AS (SELECT id, 'grouptitle' AS field, grouptitle AS text FROM docs
      UNION ALL SELECT id, 'keywordtext' AS field, {clean_sql('keywordtext')} AS text FROM docs),
toks AS (SELECT id, field,
                coalesce(regexp_extract_all(translate(lower(text), 'ё-' || chr(173), 'е'), '[0-9_a-zа-я]+'),
                         []) AS t FROM f)
"""

POST_TOKENS = FIELD_TEXT + """
SELECT id, field, CAST(unnest(range(1, len(t) + 1)) AS INTEGER) AS pos, unnest(t) AS term FROM toks
"""

POST_FIELD_LENGTHS = FIELD_TEXT + "SELECT id, field, len(t)::BIGINT AS dl FROM toks WHERE len(t) > 0"

POST_TOKENS_WITHOUT_STOPWORDS = f"""
SELECT * FROM ({POST_TOKENS})
WHERE term NOT IN ('the', 'and', 'a', 'of', 'to', 'is', 'it', 'in', 'on', 'for', 'и', 'в', 'не', 'на')
"""
