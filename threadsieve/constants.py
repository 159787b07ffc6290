"""Content types and fixed limits of the search index."""

# Numeric content type ids by class name, as stored in the forum's tables.
CONTENT_TYPES = {
    "Post": 1,
    "Thread": 2,
    "Forum": 3,
    "SocialGroupMessage": 4,
    "SocialGroupDiscussion": 5,
    "SocialGroup": 6,
    "VisitorMessage": 7,
    "BlogEntry": 8,
    "BlogComment": 9,
    "Article": 10,
}
CONTENT_CLASSES = {v: k for k, v in CONTENT_TYPES.items()}

POST = 1
THREAD = 2
FORUM = 3
GROUP_MESSAGE = 4
DISCUSSION = 5
SOCIAL_GROUP = 6
VISITOR_MESSAGE = 7
BLOG_ENTRY = 8
BLOG_COMMENT = 9
ARTICLE = 10

# Types that have their own index and are searched by default.
SEARCHABLE_TYPES = (POST, GROUP_MESSAGE, SOCIAL_GROUP, VISITOR_MESSAGE, BLOG_ENTRY, BLOG_COMMENT, ARTICLE)

# Types whose change-log keys name an indexed document directly.
QUEUED_TYPES = SEARCHABLE_TYPES

# Keys are packed as id * 64 + type, so a type must stay below 64.
TYPE_BITS = 64

# Default result cap of a search when the site sets no positive limit.
DEFAULT_MAX_RESULTS = 50_000

# Similar threads: how many, and how far back by default.
SIMILAR_LIMIT = 5
SIMILAR_DAYS = 365

# Forum option bit meaning "index the posts of this forum".
INDEX_POSTS_BIT = 16384

# Fields that are tokenised into postings.
TEXT_FIELDS = ("grouptitle", "keywordtext")
