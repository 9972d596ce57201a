"""lexistat: word-frequency analytics for a multilingual text corpus on Spark.

The library reads a corpus filed as text files in one folder per language
(delivered as line tables or read straight from directories), splits it into
Unicode words, counts the words per document, per language and for the whole
corpus, removes stopwords per language or pooled over every list, ranks the
frequent and the rare words, profiles the corpus and its delivery, and writes
ordered text reports.  Every step is a DataFrame transformation that Catalyst
plans; nothing is collected to the driver.
"""

__version__ = "0.1.0"
