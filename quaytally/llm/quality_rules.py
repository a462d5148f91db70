"""Rule-based quality filtering, with threshold rules compiled into a single projection.

The metrics follow those published with the Gopher models (Rae et al., 2021). All are built-in Spark
expressions over a single document's text, so the job is a scan with no shuffle or Python UDFs.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaytally.llm import WORD_PATTERN


class Rule(NamedTuple):
    """A threshold rule that fails if the metric `count` divided by the metric `per` is out of bounds.

    Bounds are inclusive. The rule is skipped when the `per` metric is zero.
    """

    name: str
    count: str
    per: str | None = None
    minimum: float | None = None
    maximum: float | None = None


BASE_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Always applied, since the other ratios are unreliable for short or highly repetitive text.
BASE_RULES = (
    Rule("too_short", "n_words", minimum=50),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", maximum=0.5),
)
DEFAULT_RULES = (
    Rule("word_length", "word_chars", per="n_words", minimum=3, maximum=10),
    Rule("symbols", "n_symbols", per="n_words", maximum=0.1),
    Rule("capitals", "n_capitals", per="word_chars", maximum=0.5),
    Rule("stop_words", "n_stop_words", per="n_words", minimum=0.04),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", maximum=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", maximum=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", maximum=0.3),
)

# Common function words in English, German, French and Spanish, one line per language.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from have in is it not of on or that the this to was with
    als auch auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    au avec ce dans de des du en est et il la le les par pas pour que qui sur un une
    al como con de del el en es la las lo los no para por que se su un una y
    """.split())
SYMBOL_PATTERN = "[#*$%&|<>]"
BULLETS = list("-*•‣◦▪")


def check_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, whether it passes all rules, and the rules it fails.

    Returns one row per input row, so empty input returns no rows.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = docs.select("doc_id", evaluate_rules(F.col("text")).alias("verdict"))
    leading_cols = [*BASE_MEASURES, "base_failed", "kept", "failed_rules"]
    output_cols = dict.fromkeys([*leading_cols, *results.select("verdict.*").columns])
    return results.select("doc_id", *(f"verdict.{name}" for name in output_cols))


def filter_by_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Keep rows whose `text` passes all rules, preserving all columns and duplicates."""
    return docs.filter(evaluate_rules(F.col("text"), rules, stop_words)["kept"])


def evaluate_rules(
    text: Column,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> Column:
    """Compile the base rules and `rules` into a single expression over the full text.

    Returns a struct with the `compute_text_metrics` fields, `base_failed`, `kept` and
    `failed_rules` (rule names). Null text is treated as empty and fails as too short. The result
    depends on no other column. For languages other than the four built in, pass their `stop_words`
    or omit the stop word rule.
    """

    def apply_rules(metrics: Column) -> Column:
        def get_failed_rules(rule_set: Sequence[Rule]) -> Column:
            names = []
            for rule in rule_set:
                divisor = metrics[rule.per] if rule.per else F.lit(1)
                value = F.try_divide(metrics[rule.count], divisor)
                is_out_of_bounds = (value < F.lit(rule.minimum)) | (
                    value > F.lit(rule.maximum)
                )
                names.append(F.when(is_out_of_bounds, rule.name))
            return F.array_compact(F.array(*names))

        failed_rules = get_failed_rules([*BASE_RULES, *rules])
        return (
            metrics.withField("base_failed", F.size(get_failed_rules(BASE_RULES)) > 0)
            .withField("kept", F.size(failed_rules) == 0)
            .withField("failed_rules", failed_rules)
        )

    return evaluate_once(compute_text_metrics(text, stop_words), apply_rules)


def compute_text_metrics(
    text: Column, stop_words: Iterable[str] = STOP_WORDS
) -> Column:
    """Return a struct with the following counts over the full text:

    n_words, word_chars       words, and the code points in them
    n_symbols, n_capitals     markup symbols and uppercase letters
    n_digits, n_exclamations  digits, and exclamation or question marks
    n_repeat_words            words covered by a trigram that occurs more than once
    n_distinct_words          distinct words
    n_stop_words              stop words, including capitalised forms
    n_lines, n_dup_lines      lines containing a word, and those that duplicate an earlier line
    n_bullet_lines            lines that start with a bullet
    n_ellipsis_lines          lines that end with an ellipsis
    """
    text = F.coalesce(text, F.lit(""))
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def starts_with_bullet(line: Column) -> Column:
        return F.regexp_substr(line, F.lit(r"\S")).isin(BULLETS)

    def ends_with_ellipsis(line: Column) -> Column:
        trimmed = F.rtrim(F.replace(line, F.lit("\r")))
        return trimmed.endswith("...") | trimmed.endswith("…")

    def build_metrics(parsed: Column) -> Column:
        words = parsed["words"]
        lines = parsed["lines"]
        special_chars = parsed["marks"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(special_chars, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeat_words(words),
            "n_capitals": F.regexp_count(special_chars, F.lit(r"\p{Lu}")),
            "n_digits": F.regexp_count(special_chars, F.lit("[0-9]")),
            "n_exclamations": F.regexp_count(special_chars, F.lit("[!?]")),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_forms))
            ),
            "n_lines": F.size(lines),
            "n_bullet_lines": F.size(F.filter(lines, starts_with_bullet)),
            "n_ellipsis_lines": F.size(F.filter(lines, ends_with_ellipsis)),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    parsed = F.struct(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        # Strip the most common characters in one pass, so each character count scans far less text.
        F.regexp_replace(text, "[a-z ,.]+", "").alias("marks"),
    )
    return evaluate_once(parsed, build_metrics)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once per row however often it is referenced.

    A named column does not guarantee this: the optimizer inlines its expression into filters and
    lambdas, where re-splitting the text for every word would take quadratic time.
    """
    return F.transform(F.array(value), func)[0]


def _count_repeat_words(words: Column) -> Column:
    """Count the words covered by at least one repeated trigram.

    Sorting makes equal trigrams adjacent, so a text of n words takes O(n log n) time. All trigrams
    are first sorted as integers, with a hash in the high bits and the position in the low bits.
    Only those that share a hash are then built and sorted as strings, so hash collisions cannot
    affect the count.
    """

    def find_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
        def filter_sorted(sorted_entries: Column) -> Column:
            def is_duplicate(entry: Column, idx: Column) -> Column:
                prev_entry = F.get(sorted_entries, idx - 1)
                next_entry = F.get(sorted_entries, idx + 1)
                return (key(entry) == key(prev_entry)) | (key(entry) == key(next_entry))

            return F.filter(sorted_entries, is_duplicate)

        return evaluate_once(F.sort_array(entries), filter_sorted)

    def encode_trigram(word: Column, idx: Column) -> Column:
        return F.shiftleft(F.xxhash64(word, words[idx + 1], words[idx + 2]), 32) + idx

    def decode_trigram(code: Column) -> Column:
        idx = F.pmod(code, 2**32).cast("int")
        return F.concat_ws(
            " ", words[idx], words[idx + 1], words[idx + 2], idx.cast("string")
        )

    codes = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), encode_trigram
    )
    candidates = find_duplicates(codes, key=lambda code: F.shiftright(code, 32))
    repeated = find_duplicates(
        F.transform(candidates, decode_trigram), lambda x: F.substring_index(x, " ", 3)
    )
    starts = F.transform(
        repeated, lambda trigram: F.substring_index(trigram, " ", -1).cast("int")
    )
    covered = F.flatten(F.transform(starts, lambda idx: F.array(idx, idx + 1, idx + 2)))
    return F.size(F.array_distinct(covered))
