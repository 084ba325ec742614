"""Text cleaning and tokenising as native column expressions.

The pipeline is: delete mis-decoded sequences, lower-case, take maximal runs of ASCII
letters, digits and underscore, drop English stop words. Everything is a JVM expression
(``regexp_replace``, ``regexp_extract_all``, ``filter`` with an ``IN`` set), so it runs
inside whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five mis-decoded character sequences (UTF-8 punctuation read as MacRoman) that
# are deleted from titles and content.
MOJIBAKE_SEQUENCES: tuple[str, ...] = ("Äö", "Äî", "Äú", "Ä√©", "Äù")

# Spark 4.1.2's default English stop-word list, as
# StopWordsRemover.loadDefaultStopWords("english") returns it (181 words).
STOP_WORDS_EN: tuple[str, ...] = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers",
    "herself", "it", "its", "itself", "they", "them", "their", "theirs", "themselves",
    "what", "which", "who", "whom", "this", "that", "these", "those", "am", "is", "are",
    "was", "were", "be", "been", "being", "have", "has", "had", "having", "do", "does",
    "did", "doing", "a", "an", "the", "and", "but", "if", "or", "because", "as", "until",
    "while", "of", "at", "by", "for", "with", "about", "against", "between", "into",
    "through", "during", "before", "after", "above", "below", "to", "from", "up", "down",
    "in", "out", "on", "off", "over", "under", "again", "further", "then", "once", "here",
    "there", "when", "where", "why", "how", "all", "any", "both", "each", "few", "more",
    "most", "other", "some", "such", "no", "nor", "not", "only", "own", "same", "so",
    "than", "too", "very", "s", "t", "can", "will", "just", "don", "should", "now",
    "i'll", "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd", "he'd",
    "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's", "we're",
    "they're", "i've", "we've", "you've", "they've", "isn't", "aren't", "wasn't",
    "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't",
    "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could",
    "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's",
    "where's", "who's", "why's", "would",
)

# A word is a maximal run of ASCII letters, digits and underscore.
WORD_PATTERN = r"[A-Za-z0-9_]+"


def sequences_pattern(sequences: Sequence[str]) -> str:
    """A Java regex matching any of ``sequences`` literally."""
    return "|".join(re.escape(s) for s in sequences)


def strip_sequences(col: Column | str, sequences: Sequence[str] = MOJIBAKE_SEQUENCES) -> Column:
    """Delete every occurrence of each sequence in one left-to-right pass; null stays null."""
    col = F.col(col) if isinstance(col, str) else col
    if not sequences:
        return col
    return F.regexp_replace(col, sequences_pattern(sequences), "")


def words(col: Column | str) -> Column:
    """Lower-case the text and split it into maximal ASCII word runs, in text order."""
    col = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(F.lower(col), F.lit(WORD_PATTERN), 0)


def drop_stop_words(tokens: Column | str, stop_words: Sequence[str] = STOP_WORDS_EN) -> Column:
    """Remove stop words from an array of words, keeping order and repeats.

    ``isin`` with many literals is planned as a hash-set lookup (``INSET``), so each word
    costs one probe whatever the size of the list. ``array_except`` is not used because
    it also removes repeated words.
    """
    tokens = F.col(tokens) if isinstance(tokens, str) else tokens
    stop = list(stop_words)
    return F.filter(tokens, lambda w: ~w.isin(stop))


def clean_tokens(content: Column | str, sequences: Sequence[str] = MOJIBAKE_SEQUENCES,
                 stop_words: Sequence[str] = STOP_WORDS_EN) -> Column:
    """Sequences deleted, lower-cased, split into words, stop words dropped."""
    return drop_stop_words(words(strip_sequences(content, sequences)), stop_words)


def trim_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing white space of any Unicode kind."""
    col = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")
