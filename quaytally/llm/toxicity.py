"""Toxicity scores from a weighted lexicon, matched by an Aho-Corasick automaton.

A text is first folded, so that look-alike letters and digits in place of letters hide nothing. Some
characters stay open: a 1 may be an i or an l, an é may be an e, and an @ may be an a or stand
between two words. The automaton runs on an alphabet that merges all their readings, and each of its
hits is checked against the folded text. The weights of the terms outside exception phrases are
added up and divided by the length of the text.

A lexicon can be written by hand, or learned from labelled documents in any language.
"""

import math
import re
import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaytally.folders import ensure_checkpoint_dir, materialize

# Documents are dealt into folds by the CRC-32 of their id. One fold's labels are never learned.
FOLDS = 5
HELD_OUT_FOLD = 0

# Cyrillic and Greek letters, and the Latin letters that they look like. A capital may resemble
# another letter than its small form does.
HOMOGLYPHS = {
    **str.maketrans(
        "АВЕКМНОРСТУХЅІЈавекмнорстухѕіјԁ", "ABEKMHOPCTYXSIJabekmhopctyxsijd"
    ),
    **str.maketrans("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαβεικνορτυχ", "ABEZHIKMNOPTYXabeikvoptux"),
}
# Digits that are typed in place of a letter.
SUBSTITUTES = str.maketrans("034578", "oeastb")
# Characters that can be read as any of these letters. The signs may also end or start a word.
READINGS = {"1": "il", "!": "il", "$": "s", "@": "a"}
SIGNS = "!$@"
# The Latin letters with accents, and those letters without them.
UNACCENTED = {
    code: unicodedata.normalize("NFD", chr(code))[0]
    for code in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)]
}
# Harmless English phrases that contain a word which is often an insult.
EXCEPTION_PHRASES = (
    "dumb waiter",
    "garbage collection",
    "garbage collector",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash can",
)

# Added to the number of words, so that one stray match does not condemn a short text.
LENGTH_PRIOR = 50
# Learning: a toxic term is this many times as frequent in toxic texts as in clean ones, few terms
# are toxic, and a term that is less likely to be so than the last value is left out.
TOXIC_RATE_RATIO = 40
PRIOR_LOG_ODDS = -7.0
MIN_WEIGHT = 0.1
# A stem has one of these lengths, and toxic words go on from it in at least so many ways.
STEM_LENGTHS = range(4, 9)
MIN_STEM_BRANCHES = 3

_OTHER_SCRIPT = re.compile(r"[\u0370-\u052f]+")
# Characters without a width: invisible ones, and marks that have merged with no letter.
_WIDTHLESS = re.compile(
    r"[\xad\u0300-\u036f\u1ab0-\u1aff\u1dc0-\u1dff\u20d0-\u20ff"
    r"\u200b-\u200f\u2060\ufe00-\ufe0f\ufeff]"
)
_DIGITS_AND_SIGNS = re.compile(f"[0-9{SIGNS}]+")
_SIGN = re.compile(f"[{SIGNS}]")
_OUTER_SIGNS = re.compile(rf"[{SIGNS}](?:(?<!\S.)[{SIGNS}]*+|[{SIGNS}]*+(?!\S))")
_WORD = re.compile(rf"[\w{SIGNS}]+")


class Lexicon(NamedTuple):
    """Terms with their weights, the phrases in which they do not count, and the toxic density.

    A term is a word, a phrase, or a stem that ends in `*`. A text whose weight per word reaches
    `threshold` scores 0.5.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTION_PHRASES
    threshold: float = 0.01


def score_toxicity(
    spark: SparkSession, data_dir: str, *, max_examples: int = 10_000
) -> DataFrame:
    """Score every document's toxicity from 0 to 1, and predict 1 from a score of 0.5 on.

    The lexicon is learned from at most `max_examples` labelled documents outside the held-out
    fold. Every input row gives one result row; for a null `doc_id`, `held_out` is null. An empty
    table gives no rows.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")

    is_held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    lexicon = learn_lexicon(docs, labels.where(~is_held_out), max_examples)
    return docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        toxicity_score(F.col("text"), lexicon).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_score(text: Column, lexicon: Lexicon) -> Column:
    """Score a whole text from 0 to 1. Null and empty texts, and those without a match, score 0."""
    return 1 - lexicon.threshold / (term_density(text, lexicon) + lexicon.threshold)


def term_density(text: Column, lexicon: Lexicon) -> Column:
    """Add up the weights of the terms in a text, per word.

    Terms match from the start of a word. Where several start at the same word the heaviest counts,
    and none does if that word is part of an exception phrase. Added accents hide no term, but a
    term's own accents have to be there, since they often are all that sets it apart.
    """

    @F.pandas_udf("double")
    def densities(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = _build_automaton(lexicon)
        for texts in batches:
            yield pd.Series(
                [_compute_density(fold(text), automaton) for text in texts],
                dtype="float64",
            )

    return (
        densities(F.make_valid_utf8(text))
        if any(map(fold, lexicon.weights))
        else F.lit(0.0)
    )


def fold(text: str | None) -> str:
    """Reduce a text to its words in lower-case letters, with one space between them.

    Accents stay, and so do the characters in `READINGS` where they touch a letter.
    """
    text = text or ""
    if not text.isascii():
        text = unicodedata.normalize("NFKD", text)
        text = _OTHER_SCRIPT.sub(lambda run: run[0].translate(HOMOGLYPHS), text)
        text = _WIDTHLESS.sub("", unicodedata.normalize("NFC", text.casefold()))
    text = text.casefold().replace("_", " ")

    def as_letters(run: re.Match) -> str:
        """Read `1d10t` and `id!ot` as a word, but leave `2024` a number and `no!!` a shout."""
        if text[run.end() : run.end() + 1].isalpha():
            return run[0].translate(SUBSTITUTES)
        if text[run.start() - 1 : run.start()].isalpha():
            return run[0].translate(SUBSTITUTES).rstrip("!")
        return _SIGN.sub(" ", run[0])

    return " ".join(_WORD.findall(_DIGITS_AND_SIGNS.sub(as_letters, text)))


def _canonicalize_ambiguous_chars(folded: str) -> str:
    for character, letters in READINGS.items():
        folded = folded.replace(character, letters[0])
    return folded


def _merge_confusable_letters(folded: str) -> str:
    """Write alike all letters that one character can stand for."""
    plain = folded if folded.isascii() else folded.translate(UNACCENTED)
    return _canonicalize_ambiguous_chars(plain).replace("l", "i")


def _build_automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    """Build one automaton of all terms and exceptions, the latter without a weight."""
    automaton = ahocorasick.Automaton()
    for term, weight in [
        *lexicon.weights.items(),
        *((text, None) for text in lexicon.exceptions),
    ]:
        if pattern := _canonicalize_ambiguous_chars(fold(term)):
            key = _merge_confusable_letters(pattern)
            automaton.add_word(
                key, [*automaton.get(key, []), (pattern, term[-1] == "*", weight)]
            )
    automaton.make_automaton()
    return automaton


def _compute_density(folded: str, automaton: ahocorasick.Automaton) -> float:
    heaviest = {}
    excused = set()
    borders = f" {SIGNS}"
    # The second text finds the phrases that have a sign between their words.
    for text in {f" {folded} ", _SIGN.sub(" ", f" {folded} ")}:
        for last, entries in automaton.iter(_merge_confusable_letters(text)):
            for pattern, is_stem, weight in entries:
                start = last + 1 - len(pattern)
                if text[start - 1] not in borders or not (
                    is_stem or text[last + 1] in borders
                ):
                    continue
                typed = text[start : last + 1]
                readings = (
                    READINGS.get(at, at + at.translate(UNACCENTED)) for at in typed
                )
                if all(wanted in letters for wanted, letters in zip(pattern, readings)):
                    if weight is None:
                        excused.update(range(start, last + 1))
                    else:
                        heaviest[start] = max(weight, heaviest.get(start, 0.0))
    total = math.fsum(
        weight for start, weight in heaviest.items() if start not in excused
    )
    return total / (folded.count(" ") + 1 + LENGTH_PRIOR)


def learn_lexicon(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> Lexicon:
    """Learn words and stems from `docs` (doc_id, text) with `labels` (doc_id, toxic).

    A term's weight is the probability that it is toxic, given how its uses divide between toxic
    and clean documents. Harmless words that happen to start with a toxic stem become exceptions.
    The threshold is the density that misjudges the fewest examples.

    At most `max_examples` labelled documents are used, chosen by a hash of their id. Their words
    bound the lexicon, and no term or exception is dropped for its size. Null labels and null ids
    are ignored, an id counts once, and of conflicting labels the higher one holds. Without
    examples of both kinds, the lexicon is empty and every text scores 0.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    chosen = (
        labels.groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("is_toxic"))
        .dropna()
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )

    @F.pandas_udf("string")
    def folded(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda text: _canonicalize_ambiguous_chars(_OUTER_SIGNS.sub("", fold(text)))
        )

    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .withColumn("text", folded(F.make_valid_utf8("text")))
        .groupBy("doc_id", "is_toxic")
        .agg(F.max("text").alias("text"))
        .checkpoint()
    )
    vocabulary = _count_distinct_contexts(examples).checkpoint()
    all_toxic, all_clean = vocabulary.agg(
        F.sum("toxic_uses"), F.sum("clean_uses")
    ).first()
    if not (all_toxic and all_clean):
        return Lexicon({})

    # The log of how much likelier the uses are for a toxic term than for an ordinary one.
    clean_use = math.log(
        (all_toxic + all_clean) / (TOXIC_RATE_RATIO * all_toxic + all_clean)
    )
    toxic_use = clean_use + math.log(TOXIC_RATE_RATIO)
    evidence = F.col("toxic_uses") * toxic_use + F.col("clean_uses") * clean_use

    word, term = F.col("word"), F.col("term")
    stems = [
        F.when(
            F.length(word) >= length, F.concat(F.substring(word, 1, length), F.lit("*"))
        )
        for length in STEM_LENGTHS
    ]
    by_term = vocabulary.withColumn("term", F.explode(F.array(word, *stems))).dropna(
        subset="term"
    )
    branch = F.when(F.col("toxic_uses") > 0, F.substr(word, F.length(term), F.lit(1)))
    terms = materialize(
        by_term.groupBy("term")
        .agg(
            F.sum("toxic_uses").alias("toxic_uses"),
            F.sum("clean_uses").alias("clean_uses"),
            (F.min("first_toxic_id") < F.max("last_toxic_id")).alias("is_in_several"),
            F.count_distinct(branch).alias("branches"),
        )
        .where(F.col("is_in_several"))
        .where(~term.endswith("*") | (F.col("branches") >= MIN_STEM_BRANCHES))
        .select("term", (1 / (1 + F.exp(-PRIOR_LOG_ODDS - evidence))).alias("weight"))
        .where(F.col("weight") >= MIN_WEIGHT)
    )
    harmless = (
        by_term.where(evidence < 0).join(terms, "term", "left_semi").select("word")
    )
    exceptions = [
        *EXCEPTION_PHRASES,
        *sorted(row.word for row in harmless.distinct().collect()),
    ]
    lexicon = Lexicon(dict(sorted(terms.collect())), exceptions)

    judged = examples.select(term_density(F.col("text"), lexicon), "is_toxic").collect()
    return lexicon._replace(threshold=_find_best_threshold(judged) or lexicon.threshold)


def _find_best_threshold(judged: list[tuple[float, bool]]) -> float | None:
    """Cut between two densities where the fewest examples fall on the wrong side.

    Of equally good gaps the widest is taken. There is none if all densities are equal.
    """
    cuts = []
    errors = sum(not is_toxic for _, is_toxic in judged)
    for (density, is_toxic), (next_density, _) in pairwise(sorted(judged)):
        errors += 1 if is_toxic else -1
        if density < next_density:
            cuts.append((errors, density - next_density, (density + next_density) / 2))
    return min(cuts)[2] if cuts else None


def _count_distinct_contexts(examples: DataFrame) -> DataFrame:
    """Count each word's independent uses in toxic and in clean examples.

    Copied text is no new evidence. So a word counts once between the same two neighbours, as clean
    if any clean document has it there. A document that is mostly made of such repeats is a near
    copy or a loop, and is left out.
    """
    words = F.split("text", " ")
    with_neighbours = F.arrays_zip(
        words.alias("word"),
        F.array_prepend(words, "").alias("before"),
        F.slice(words, 2, F.size(words)).alias("after"),
    )
    toxic_id = F.when(F.col("is_toxic"), F.col("doc_id"))
    return (
        examples.withColumn("n_words", F.size(words))
        .select("doc_id", "is_toxic", "n_words", F.inline(with_neighbours))
        .where(F.col("word") != "")
        .groupBy("word", F.hash("before", "after"))
        .agg(
            F.bool_and("is_toxic").alias("is_toxic"),
            F.min("doc_id").alias("doc_id"),
            F.min_by("n_words", "doc_id").alias("n_words"),
        )
        .withColumn("new_uses", F.count("*").over(Window.partitionBy("doc_id")))
        .where(2 * F.col("new_uses") > F.col("n_words"))
        .groupBy("word")
        .agg(
            F.count_if("is_toxic").alias("toxic_uses"),
            F.count_if(~F.col("is_toxic")).alias("clean_uses"),
            F.min(toxic_id).alias("first_toxic_id"),
            F.max(toxic_id).alias("last_toxic_id"),
        )
    )
