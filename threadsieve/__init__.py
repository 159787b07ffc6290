"""threadsieve: forum content indexing and search as Spark DataFrame jobs.

The package flattens forum posts, blogs, group discussions, visitor messages and
articles into one document table, cleans their markup, inverts the text into a
postings table, and answers ranked keyword, tag and attribute searches with one
best hit per thread.  A change log keeps a small delta index fresh between full
rebuilds, in batch or as a Structured Streaming job.

Layout:
  functions/  column-level rules (keys, CRC, cleaning, tokenising, stemming)
  operators/  DataFrame -> DataFrame building blocks
  plans/      end-to-end searches, similar threads, index build and refresh
  sources/    table access, ranged extract, dictionaries, XML feed, publishing
  streaming/  change-log streams
  jobs        one function per named job, taking (spark, folder)
"""

__version__ = "0.1.0"
