"""Heuristic quality rules: a table of thresholds, compiled into a single projection.

No shuffle or UDF is needed. The signals follow those of Rae et al., "Scaling
Language Models: Methods, Analysis & Insights from Training Gopher" (2021).
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    concat_ws,
    get,
    least,
    length,
    lit,
    lower,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from searchtide.llm.frames import let, with_struct_fields

SPACE = r"\x20\x09-\x0D"
REPEAT_WINDOW = 8

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by at this are or from have not
    der die das und den von zu mit ist nicht ein eine auf für sich des dem im
    le la les de et un une du en est que qui dans pour pas sur au
    el los las y del se por con para una es no lo
    """.split())


@dataclass(frozen=True)
class Rule:
    """A threshold check: ``count``, divided by ``per`` if given, must be within both limits.

    ``count`` and ``per`` name columns added by :func:`apply_rules`. Limits are compared without
    rounding, and a ratio of 0/0 passes.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def is_broken(self, counts: Column) -> Column:
        def excess_over(limit: float) -> Column:
            threshold = Fraction(limit).limit_denominator()
            total = counts[self.per] if self.per else 1
            return (
                counts[self.count] * threshold.denominator - total * threshold.numerator
            )

        too_low = (
            lit(False) if self.at_least is None else excess_over(self.at_least) < 0
        )
        too_high = lit(False) if self.at_most is None else excess_over(self.at_most) > 0
        return too_low | too_high


# Language-independent rules that reject unusable text.
BASE_RULES = (
    Rule("too_short", "n_words", at_least=20),
    Rule("repeated_passages", "n_repeat_words", per="n_words", at_most=0.3),
)

# Rules that check whether a text is natural-language prose.
PROSE_RULES = (
    Rule("word_length", "word_chars", per="n_words", at_least=3, at_most=12),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.1),
    Rule("few_stop_words", "n_stop_words", per="n_words", at_least=0.02),
    Rule("few_lower_case_words", "n_lower_case_words", per="n_words", at_least=0.6),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.4),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    Rule("cut_off_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def apply_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    base_rules: Sequence[Rule] = BASE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the count columns, ``failed_rules``, ``base_failed`` and ``kept`` to each document.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines
    that duplicate an earlier line. ``n_repeat_words`` counts words covered by an eight-word window
    that occurs more than once in the text. A null or blank text has counts of 0, so it fails as
    too short. Each row is evaluated independently, using only its own text.
    """

    def get_failed_rules(rule_set: Sequence[Rule], counts: Column) -> Column:
        names = [when(rule.is_broken(counts), rule.name) for rule in rule_set]
        return array_compact(array(*names).cast("array<string>"))

    text = coalesce("text", lit(""))
    words_and_lines = struct(
        array_remove(split(text, f"[{SPACE}]+"), "").alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]")).alias(
            "lines"
        ),
    )
    counts_struct = let(
        words_and_lines,
        lambda parts: _counts(text, parts["words"], parts["lines"], stop_words),
    )
    count_names = documents.select(counts_struct).schema[0].dataType.names

    def evaluate_rules(counts: Column) -> Column:
        failed_rules = get_failed_rules([*base_rules, *rules], counts)
        return struct(
            *(counts[name].alias(name) for name in count_names),
            failed_rules.alias("failed_rules"),
            (size(get_failed_rules(base_rules, counts)) > 0).alias("base_failed"),
            (size(failed_rules) == 0).alias("kept"),
        )

    return with_struct_fields(documents, let(counts_struct, evaluate_rules))


def _counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    def count_matches(items: Column, pattern: str) -> Column:
        return size(F.filter(items, lambda item: item.rlike(pattern)))

    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_stop_words": size(
            F.filter(words, lambda word: lower(word).isin(*stop_words))
        ),
        # Letters from caseless scripts count as lowercase.
        "n_lower_case_words": count_matches(words, r"[\p{Ll}\p{Lo}]"),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(F.filter(lines, _starts_with_bullet)),
        "n_ellipsis_lines": size(F.filter(lines, _ends_in_ellipsis)),
    }
    return struct(*(count.cast("bigint").alias(name) for name, count in counts.items()))


def _starts_with_bullet(line: Column) -> Column:
    return substring(btrim(line, lit(" \t")), 1, 1).isin("-", "*", "•")


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = btrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by sliding windows that occur more than once.

    Most texts short-circuit to 0 because all their window hashes are distinct. Otherwise, the
    windows themselves are sorted so that duplicates are adjacent.
    """
    num_windows = size(words) - (REPEAT_WINDOW - 1)

    def map_windows(func: Callable[[list[Column], Column], Column]) -> Column:
        # Index the words individually, since ``slice`` would copy the whole array each time.
        return transform(
            sequence(lit(0), num_windows - 1),
            lambda i: func([words[i + offset] for offset in range(REPEAT_WINDOW)], i),
        )

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, i: Column) -> Column:
            prev_window = get(sorted_windows, i - 1)
            next_window = get(sorted_windows, i + 1)
            return (window["words"] == prev_window["words"]) | (
                window["words"] == next_window["words"]
            )

        return sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(word_counts, lit(0), lambda total, count: total + count)

    hashes = map_windows(lambda window, _: xxhash64(*window))
    windows = map_windows(
        lambda window, i: struct(
            concat_ws(" ", *window).alias("words"), i.alias("start")
        )
    )
    return (
        when(num_windows < 2, 0)
        .when(size(array_distinct(hashes)) == num_windows, 0)
        .otherwise(
            let(let(sort_array(windows), find_duplicate_starts), count_covered_words)
        )
    )
