"""Expected-result SQL (DuckDB dialect, RE2 patterns) for the clean-up rules."""

_BODIES = "(SELECT DISTINCT ON (postid) postid, lower(pagetext) AS text FROM post)"

_LITERALS = "replace(replace(replace(replace(text, ';)', ''), 'B)', ''), '-_-', ''), '-', '')"
_QUOTES = r"regexp_replace({x}, '(?is)\[quote(=.*?)?\].*?\[/quote\]', '', 'g')"
_OPEN = r"regexp_replace({x}, '(?i)\[(list|color|size|email|url|thread|post|img|video)(=.*?)?\]', '', 'g')"
_CLOSE = r"regexp_replace({x}, '(?i)\[/(list|color|size|email|url|thread|post|img|video)\]', '', 'g')"
_PLAIN = (r"regexp_replace({x}, '(?i)\[/?(b|i|u|s|left|center|code|right|highlight|noparse|sub|sup|attach|qr)\]',"
          r" '', 'g')")
_SMILIES = (r"regexp_replace({x}, ':(mellow:|lol:|rolleyes:|wub:|unsure:|wacko:|blink:|excl:|devil:|innocent:|"
            r"bash:|angry:|ninja:|blush:|bleh:|coffee:|megalol:|haha:|clap:|harhar:|licklips:|gun_rifle:|"
            r"drinks_cheers:|cry:|beer:|thumbsup:|wow:|confused:|\?:|D|P|o|\)|\()', '', 'g')")


def clean_sql(x: str) -> str:
    """The whole rule set applied to SQL expression ``x``."""
    lit = _LITERALS.replace("text", x) if x != "text" else _LITERALS
    e = _QUOTES.format(x=lit)
    e = _OPEN.format(x=e)
    e = _CLOSE.format(x=e)
    e = _PLAIN.format(x=e)
    return _SMILIES.format(x=e)


POSTS_WITHOUT_LITERALS = f"SELECT postid, {_LITERALS} AS cleaned FROM {_BODIES}"
POSTS_WITHOUT_QUOTES = f"SELECT postid, {_QUOTES.format(x='text')} AS cleaned FROM {_BODIES}"
POSTS_WITHOUT_MARKUP = (f"SELECT postid, {_PLAIN.format(x=_CLOSE.format(x=_OPEN.format(x='text')))} AS cleaned "
                        f"FROM {_BODIES}")
POSTS_WITHOUT_SMILIES = f"SELECT postid, {_SMILIES.format(x='text')} AS cleaned FROM {_BODIES}"
CLEANED_POSTS = f"SELECT postid, {clean_sql('text')} AS cleaned FROM {_BODIES}"
POSTS_VALID_UTF8 = "SELECT DISTINCT ON (postid) postid, pagetext AS pagetext_valid FROM post"

NORMALIZED_THREAD_TITLES = r"""
SELECT threadid,
       replace(trim(translate(lower(trim(title, ' ')), '\@~/()|"!&''^$=+', '               '), ' '), '-', '') AS norm
FROM thread
"""
