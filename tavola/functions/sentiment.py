"""Lexicon sentiment labels for review text, after Hu and Liu (KDD 2004).

The text is lower-cased and its white space collapsed. Whole-word hits of the
positive and negative word lists are counted; a word right after a negator
("not good", "never fresh", optionally with one intensifier in between, as in
"not very good") counts for the other side. More positive hits give
'positive', more negative hits 'negative', a tie with hits 'mixed', and no
hits 'neutral'. Null text gives a null label.

One regular-expression pass marks the words that follow a negator; the words
are then counted against the lists with hash-set lookups, all in the JVM on
every executor. Callers may pass their own word lists, or replace the whole
labeller with any Column -> Column function.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default positive words: English restaurant-review vocabulary, then a few
# common French, Spanish, Italian, Portuguese and German words.
POSITIVE_WORDS = (
    "good great excellent amazing awesome fantastic wonderful superb outstanding "
    "perfect lovely nice delicious tasty yummy fresh crispy tender juicy flavorful "
    "flavourful friendly polite helpful kind attentive welcoming generous fast quick "
    "prompt speedy hot warm clean cozy love loved loving like liked enjoy enjoyed "
    "best better recommend recommended happy pleased impressed satisfied fine "
    "decent gorgeous divine brilliant incredible exceptional memorable "
    "bon bonne bons délicieux délicieuse excellent parfait super "
    "bueno buena buenos buenas rico rica delicioso deliciosa excelente genial "
    "buono buona ottimo ottima squisito delizioso "
    "bom boa ótimo ótima gostoso "
    "gut lecker toll super ausgezeichnet prima"
).split()

# Default negative words, in the same order of languages.
NEGATIVE_WORDS = (
    "bad poor awful terrible horrible dreadful disgusting gross nasty inedible "
    "stale soggy bland greasy oily burnt burned raw undercooked overcooked salty "
    "dry cold lukewarm tasteless rude unfriendly impolite slow late delayed "
    "overpriced expensive dirty wrong missing broken spilled worst worse hate "
    "hated disappointing disappointed disappointment mediocre sad sick "
    "avoid never-again unacceptable "
    "mauvais mauvaise froid froide horrible dégoûtant "
    "malo mala malos malas pena frío fría horrible asqueroso "
    "cattivo cattiva freddo pessimo "
    "ruim fria frio péssimo "
    "schlecht kalt furchtbar schrecklich"
).split()

# Words that flip the polarity of the word after them.
NEGATORS = (
    "not no never isn't wasn't aren't weren't don't doesn't didn't won't can't "
    "cannot couldn't hardly nothing pas ni nunca nicht kein keine"
).split()

# Words allowed between a negator and the word it flips ("not very good").
INTENSIFIERS = "very so too really that quite particularly".split()


@dataclass(frozen=True)
class Lexicon:
    positive: tuple[str, ...] = tuple(POSITIVE_WORDS)
    negative: tuple[str, ...] = tuple(NEGATIVE_WORDS)
    negators: tuple[str, ...] = tuple(NEGATORS)
    intensifiers: tuple[str, ...] = tuple(INTENSIFIERS)


DEFAULT_LEXICON = Lexicon()

# Letters and digits of any script, plus the apostrophe and hyphen inside words.
_WORD_CHAR = r"[\p{L}\p{N}'\-]"
# Put in front of a word that follows a negator, so it counts for the other side.
_FLIP = "~"


def _alternation(words) -> str:
    unique = sorted(set(words), key=lambda w: (-len(w), w))
    return "(?:" + "|".join(_escape(w) for w in unique) + ")"


def _escape(word: str) -> str:
    return "".join("\\" + c if not (c.isalnum() or c == " ") else c for c in word)


def _negation_pattern(lex: Lexicon) -> str:
    """A negator word and the space after it, with an optional intensifier."""
    return rf"(?<!{_WORD_CHAR}){_alternation(lex.negators)} (?:{_alternation(lex.intensifiers)} )?(?={_WORD_CHAR})"


def normalized_text(text: Column) -> Column:
    """Lower-cased text with straight apostrophes and single spaces."""
    return F.trim(F.regexp_replace(F.translate(F.lower(text), "\u2018\u2019\u02bc", "'''"), r"\s+", " "))


def _tokens(text: Column, lexicon: Lexicon) -> Column:
    """Words of the normalised text; a word after a negator carries the flip mark."""
    marked = F.regexp_replace(normalized_text(text), _negation_pattern(lexicon), _FLIP)
    words = F.split(marked, rf"[^\p{{L}}\p{{N}}'\-{_FLIP}]+")
    return F.filter(words, lambda w: w != "")


def sentiment_scores(text: Column, lexicon: Lexicon = DEFAULT_LEXICON) -> tuple[Column, Column]:
    """(positive hits, negative hits) of a text, negation applied.

    Word lists become hash-set membership tests, so the cost per word does not
    grow with the size of the lexicon."""
    positive = list(lexicon.positive) + [_FLIP + w for w in lexicon.negative]
    negative = list(lexicon.negative) + [_FLIP + w for w in lexicon.positive]
    tokens = _tokens(text, lexicon)
    pos = F.size(F.filter(tokens, lambda w: w.isin(*positive)))
    neg = F.size(F.filter(tokens, lambda w: w.isin(*negative)))
    return pos, neg


def sentiment_label(text: Column, lexicon: Lexicon = DEFAULT_LEXICON) -> Column:
    """'positive', 'negative', 'mixed' or 'neutral' from text alone; null for null text."""
    positive, negative = sentiment_scores(text, lexicon)
    return (
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(positive > negative, F.lit("positive"))
        .when(negative > positive, F.lit("negative"))
        .when(positive > 0, F.lit("mixed"))
        .otherwise(F.lit("neutral"))
    )
