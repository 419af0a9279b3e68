"""Column-level text functions: missing values, tokens, stop words, lemmas, author lines.

Everything here returns a ``Column`` built from Spark's own expressions
(regular expressions, higher-order array functions), so the work stays in the
JVM, inside whole-stage code generation where Spark allows it, with no Python
worker involved.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spellings that a pandas CSV reader turns into a missing value (its default
# ``na_values`` list); the landed records use several of them.
MISSING_SPELLINGS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# The 32 ASCII punctuation characters; a token made of exactly one of them is dropped.
PUNCTUATION = list(string.punctuation)

# White space as Python's str.split() sees it: Unicode White_Space plus the
# four ASCII information separators.
_WS = r"[\s\x1c-\x1f]"

# Characters the tokenizer always splits off as tokens of their own.
_SPLIT_CHARS = r"[,;:?!()\[\]{}&%$#@]"

# Word-final clitics split off as tokens of their own.
_CLITICS = r"'s|'m|'d|'re|'ve|'ll|n't"

# Noun suffix rewrites tried by the lemmatizer, as (suffix, replacement).
SUFFIX_RULES = [
    ("s", ""), ("ses", "s"), ("ves", "f"), ("xes", "x"), ("zes", "z"),
    ("ches", "ch"), ("shes", "sh"), ("men", "man"), ("ies", "y"),
]


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_missing(c: Column | str) -> Column:
    """Null or an exact missing-value spelling becomes ''; anything else is kept as stored."""
    c = _as_col(c)
    return F.when(c.isNull() | c.isin(MISSING_SPELLINGS), F.lit("")).otherwise(c)


def tokenize(c: Column | str) -> Column:
    """Lower-case Treebank-style word and punctuation tokens of a text; null gives [].

    Steps, all regular-expression rewrites on the lower-cased text:
    a double quote opening a word becomes ````, any other becomes ``''``;
    ``, ; : ? ! ( ) [ ] { } & % $ # @`` and runs of two or more dots or
    hyphens become tokens; a word's trailing period is split off unless the
    word is one letter plus the period or holds another period; the clitics
    's 'm 'd 're 've 'll n't are split off the end of a word.  The text is
    then split at white space.
    """
    t = F.lower(F.coalesce(_as_col(c), F.lit("")))
    t = F.regexp_replace(t, r'(?U)(^|[\s\x1c-\x1f(\[{])"', "$1 `` ")
    t = F.regexp_replace(t, '"', " '' ")
    t = F.regexp_replace(t, "(" + _SPLIT_CHARS + ")", " $1 ")
    t = F.regexp_replace(t, r"(\.{2,}|-{2,})", " $1 ")
    t = F.regexp_replace(
        t, r"(?U)(^|" + _WS + r")([^\s\x1c-\x1f.]{2,}|[^\s\x1c-\x1f.\p{L}])\.(?=" + _WS + r"|$)", "$1$2 ."
    )
    t = F.regexp_replace(t, "(?U)(" + _CLITICS + ")(?=" + _WS + "|$)", " $1")
    return F.filter(F.split(t, "(?U)" + _WS + "+"), lambda x: x != "")


def drop_stopwords(tokens: Column | str, stop_words: Iterable[str]) -> Column:
    """Drop stop words and one-character ASCII punctuation tokens; order and repeats survive."""
    stop = sorted(set(stop_words))
    return F.filter(_as_col(tokens), lambda x: ~x.isin(stop) & ~x.isin(PUNCTUATION))


@dataclass(frozen=True)
class Lexicon:
    """Noun lexicon for lemmatizing: base nouns and irregular forms (form -> bases)."""

    nouns: frozenset[str]
    exceptions: dict[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def valid(self) -> list[str]:
        """Words a candidate may become: base nouns and every base of an irregular form."""
        bases = {b for bs in self.exceptions.values() for b in bs}
        return sorted(self.nouns | bases)

    def size(self) -> int:
        return len(self.nouns) + sum(len(v) for v in self.exceptions.values())

    @staticmethod
    def from_rows(rows: Iterable[tuple[str, str, str | None]]) -> Lexicon:
        nouns: set[str] = set()
        exc: dict[str, set[str]] = {}
        for word, pos, base in rows:
            if pos != "noun" or word is None:
                continue
            if base is None:
                nouns.add(word)
            else:
                exc.setdefault(word, set()).add(base)
        return Lexicon(frozenset(nouns), {k: tuple(sorted(v)) for k, v in exc.items()})


# Lexicons up to this many entries are compiled into the expression itself
# (a hashed IN-set and a small map); larger ones are applied with a join.
INLINE_LEXICON_LIMIT = 20_000


def load_lexicon(lexicon_df: DataFrame, limit: int = INLINE_LEXICON_LIMIT) -> Lexicon | None:
    """Read a small noun lexicon to the driver; None when it is larger than ``limit``.

    The size is checked with a count of the noun rows before anything is
    collected, so an unexpectedly large lexicon never reaches the driver; the
    caller then takes the join path instead.
    """
    nouns = lexicon_df.where(F.col("pos") == "noun").select("word", "pos", "base")
    if nouns.limit(limit + 1).count() > limit:
        return None
    return Lexicon.from_rows((r["word"], r["pos"], r["base"]) for r in nouns.collect())


def lemma_candidates(t: Column) -> Column:
    """The token itself followed by each applicable suffix rewrite."""
    rewrites = [
        F.when(t.endswith(suf), F.concat(F.substr(t, F.lit(1), F.length(t) - len(suf)), F.lit(rep)))
        for suf, rep in SUFFIX_RULES
    ]
    return F.array(t, *rewrites)


def lemma(t: Column, lex: Lexicon) -> Column:
    """Shortest valid candidate (ties by ordinal order) among the token, its bases and rewrites."""
    cands = lemma_candidates(t)
    if lex.exceptions:
        pairs = []
        for form, bases in sorted(lex.exceptions.items()):
            pairs += [F.lit(form), F.array(*[F.lit(b) for b in bases])]
        bases = F.coalesce(F.element_at(F.create_map(*pairs), t), F.array().cast("array<string>"))
        cands = F.concat(cands, bases)
    valid = lex.valid
    good = F.filter(cands, lambda c: c.isNotNull() & c.isin(valid))
    best = F.sort_array(F.transform(good, lambda c: F.struct(F.length(c).alias("n"), c.alias("w"))))
    full = F.coalesce(F.try_element_at(best, F.lit(1))["w"], t)
    # Every suffix rule ends in "s" or "men"; a token with neither ending and
    # no irregular form has itself as its only candidate, so it maps to itself.
    plain = ~t.endswith("s") & ~t.endswith("men")
    if lex.exceptions:
        plain = plain & ~t.isin(sorted(lex.exceptions))
    return F.when(plain, t).otherwise(full)


def lemmatize(tokens: Column | str, lex: Lexicon) -> Column:
    """Map every token to its noun lemma; order and repeats are kept."""
    return F.transform(_as_col(tokens), lambda t: lemma(t, lex))


def clean_text(c: Column | str, stop_words: Iterable[str], lex: Lexicon) -> Column:
    """Tokenize, drop stop words and punctuation, lemmatize, join with one space."""
    return F.array_join(lemmatize(drop_stopwords(tokenize(c), stop_words), lex), " ")


def clean_authors(c: Column | str) -> Column:
    """Clean an author line; null gives ''.

    (1) delete each ``,? ws* - ws* [^,]+`` match (venue and host tails,
    hyphenated name parts); (2) delete runs of two or more periods;
    (3) collapse Unicode white space to one space and trim.
    """
    t = F.coalesce(_as_col(c), F.lit(""))
    t = F.regexp_replace(t, "(?U),?" + _WS + "*-" + _WS + "*[^,]+", "")
    t = F.regexp_replace(t, r"\.{2,}", "")
    t = F.regexp_replace(t, "(?U)" + _WS + "+", " ")
    return F.regexp_replace(t, "^ | $", "")


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs included)."""
    return F.regexp_replace(_as_col(c), "(?U)^" + _WS + "+|" + _WS + "+$", "")


def word_count(c: Column | str) -> Column:
    """Number of maximal runs of non-white-space characters; '' gives 0."""
    return F.coalesce(F.regexp_count(_as_col(c), F.lit(r"(?U)[^\s\x1c-\x1f]+")), F.lit(0)).cast("int")


def unigrams(c: Column | str) -> Column:
    """The vectorizer's terms: lower-case maximal runs of two or more letters, digits or underscores."""
    return F.regexp_extract_all(F.lower(F.coalesce(_as_col(c), F.lit(""))), F.lit(r"[\p{L}\p{N}_]{2,}"), 0)


def bigrams(terms: Column | str) -> Column:
    """Adjacent pairs of a term array joined by one space, in order."""
    terms = _as_col(terms)
    n = F.greatest(F.size(terms) - 1, F.lit(0))
    return F.zip_with(F.slice(terms, 1, n), F.slice(terms, 2, n), lambda a, b: F.concat(a, F.lit(" "), b))


def ngrams_1_2(terms: Column | str) -> Column:
    """Unigrams followed by bigrams, as a 1-2-gram vectorizer emits them."""
    terms = _as_col(terms)
    return F.concat(terms, bigrams(terms))
