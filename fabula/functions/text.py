"""Column-level text functions: cleaning, tokens, n-grams and word counts.

All functions build native Spark expressions (no Python UDFs), so they run
inside whole-stage code generation on the executors.

Whitespace everywhere means Python's Unicode whitespace set: U+0009-U+000D,
U+001C-U+001F, U+0085 and the Unicode space separators.  Java's ``\\s`` is
ASCII-only, so the class is spelled out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fabula.functions.lexicons import STOPWORDS

WS_CLASS = r"\t-\r\x1c-\x1f\x85\p{Z}"
WS = f"[{WS_CLASS}]"
WS_RUN = f"[{WS_CLASS}]+"
NON_WS_RUN = f"[^{WS_CLASS}]+"

TAG = r"<[^>]+>"
LINK = f"http[^{WS_CLASS}]+|www\\.[^{WS_CLASS}]+"
NOT_KEPT = f"[^a-z0-9'{WS_CLASS}]"
WORD = r"[a-z0-9]{2,}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_case(c, lowercase: bool = True) -> Column:
    """Null to empty string, stringify, and optionally lowercase."""
    s = F.coalesce(_col(c).cast("string"), F.lit(""))
    return F.lower(s) if lowercase else s


def strip_html(c) -> Column:
    """Replace every ``<...>`` tag with a space."""
    return F.regexp_replace(_col(c), TAG, " ")


def strip_links(c) -> Column:
    """Replace every run starting with ``http`` or ``www.`` up to whitespace with a space."""
    return F.regexp_replace(_col(c), LINK, " ")


def strip_punctuation(c) -> Column:
    """Replace anything but a-z, 0-9, apostrophe and whitespace with a space."""
    return F.regexp_replace(_col(c), NOT_KEPT, " ")


def collapse_whitespace(c) -> Column:
    """Collapse whitespace runs to one space and trim."""
    return F.trim(F.regexp_replace(_col(c), WS_RUN, " "))


def drop_words(tokens: Column, words=STOPWORDS) -> Column:
    """Drop listed words (and empty strings) from a token array, keeping order and repeats."""
    words = list(words)
    return F.filter(tokens, lambda t: (t != F.lit("")) & ~t.isin(words))


def remove_stopwords(c, words=STOPWORDS) -> Column:
    """Split on whitespace, drop the stopwords, join with single spaces."""
    return F.array_join(drop_words(F.split(_col(c), WS_RUN), words), " ")


def clean_text(c, lowercase: bool = True, strip_tags: bool = True,
               remove_punctuation: bool = True, stopwords: bool = False,
               collapse: bool = True, words=STOPWORDS) -> Column:
    """Clean text under switches, in a fixed order.

    lowercase -> tags -> links (always) -> punctuation -> stopwords -> whitespace.
    The switches are resolved while the expression is built, so a disabled
    step costs nothing per row.
    """
    s = fold_case(c, lowercase)
    if strip_tags:
        s = strip_html(s)
    s = strip_links(s)
    if remove_punctuation:
        s = strip_punctuation(s)
    if stopwords:
        s = remove_stopwords(s, words)
    if collapse:
        s = collapse_whitespace(s)
    return s


def neural_text(c) -> Column:
    """Cleaned text that keeps stopwords: lowercase, no tags, links or punctuation."""
    return clean_text(c)


def classical_from_neural(neural: Column, words=STOPWORDS) -> Column:
    """Stopword-free cleaned text derived from the stopword-keeping one.

    The neural text is already collapsed to single spaces, so splitting on a
    space and re-joining equals cleaning the raw text with stopword removal.
    """
    return F.array_join(drop_words(F.split(neural, " "), words), " ")


def word_count(c) -> Column:
    """Whitespace-separated runs in the raw text; 0 for null or blank."""
    return F.regexp_count(F.coalesce(_col(c), F.lit("")), F.lit(NON_WS_RUN)).cast("int")


def raw_tokens(c) -> Column:
    """Lowercased raw text split on whitespace; punctuation stays attached."""
    return F.filter(F.split(F.lower(F.coalesce(_col(c), F.lit(""))), WS_RUN),
                    lambda t: t != F.lit(""))


def space_tokens(c) -> Column:
    """Tokens of already-cleaned text (single spaces); empty text gives []."""
    return F.filter(F.split(_col(c), " "), lambda t: t != F.lit(""))


def words(c) -> Column:
    """Maximal runs of [a-z0-9] with two or more characters, in order."""
    return F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(WORD), 0)


def with_pairs(tokens: Column, sep: str = " ") -> Column:
    """Tokens followed by every adjacent pair of tokens joined by ``sep``."""
    pairs = F.zip_with(tokens, F.slice(F.concat(tokens, F.array(F.lit(None).cast("string"))), 2,
                                       F.size(tokens)),
                       lambda a, b: F.concat_ws(sep, a, b))
    pairs = F.slice(pairs, 1, F.greatest(F.size(tokens) - 1, F.lit(0)))
    return F.concat(tokens, pairs)


def ngram_terms(c) -> Column:
    """Word unigrams then adjacent bigrams, as used by the linear models."""
    return with_pairs(words(c))


def split_sentences(c) -> Column:
    """Sentences: split at whitespace runs that directly follow '.', '!' or '?'.

    The text is first trimmed of whitespace; pieces are trimmed and empty ones
    dropped.  Null gives an empty array.
    """
    t = F.regexp_replace(F.coalesce(_col(c), F.lit("")), f"^{WS_RUN}|{WS_RUN}$", "")
    parts = F.split(t, f"(?<=[.!?]){WS_RUN}")
    parts = F.transform(parts, lambda p: F.regexp_replace(p, f"^{WS_RUN}|{WS_RUN}$", ""))
    return F.filter(parts, lambda p: p != F.lit(""))


def is_blank(c) -> Column:
    """True when the text is null or holds no non-whitespace character."""
    return _col(c).isNull() | ~_col(c).rlike(f"[^{WS_CLASS}]")


def explode_tokens(arr: Column) -> Column:
    """Explode an array of tokens; callers drop the null row an empty array yields.

    The outer form is used on purpose: a plain explode makes the optimizer add
    a ``size(array) > 0`` filter that re-evaluates the whole text-cleaning
    expression a second time.
    """
    return F.explode_outer(arr)


def posexplode_tokens(arr: Column) -> Column:
    """Positional form of :func:`explode_tokens`."""
    return F.posexplode_outer(arr)


def reading_order(id_col: str, pos: str) -> Column:
    """A number that orders words by their text's integer id, null ids first, then by position.

    Its minimum is the first occurrence.  Spark updates a number in place while
    it counts; with a struct it would have to sort every word of the corpus.
    """
    text = F.coalesce(F.col(id_col).cast("decimal(20,0)"), F.lit(str(-2 ** 63 - 1)).cast("decimal(20,0)"))
    return text * F.lit(2 ** 31).cast("decimal(10,0)") + F.col(pos).cast("decimal(10,0)")
