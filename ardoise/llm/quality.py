"""Heuristic quality rules: a table of thresholds compiled into a single Spark projection.

No shuffle or UDF is needed. Each text is tokenized once, and all measures are computed in time
linear in the text length, apart from one sort.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ardoise.llm.columns import let

_WHITESPACE_CLASS = r"\x20\x09-\x0D"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 3
# Each window is packed into a long: its hash in the high bits, its position in the low bits.
_POSITION_BITS = 31

BASE_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = (
    *BASE_MEASURES,
    "n_stop_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds that a text must meet on ``measure``, or on its ratio to ``per``."""

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def __post_init__(self):
        if unknown := {self.measure, self.per} - {*MEASURES, None}:
            raise ValueError(
                f"rule {self.name} uses {unknown}, but the measures are {MEASURES}"
            )

    def broken_by(self, measures: Column) -> Column:
        """Return whether the rule is violated. Avoids division so that a 0/0 ratio passes."""
        value = measures[self.measure]
        denominator = measures[self.per] if self.per else F.lit(1)
        too_low = (
            F.lit(False)
            if self.at_least is None
            else value < denominator * self.at_least
        )
        too_high = (
            F.lit(False) if self.at_most is None else value > denominator * self.at_most
        )
        return too_low | too_high


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=50),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", at_most=0.5),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", at_least=3, at_most=12),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("stop_words", "n_stop_words", per="n_words", at_least=0.02),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.5),
)


def assess_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``MEASURES`` of each ``text``, the names of its ``failed_rules`` and a ``kept`` flag.

    Words are split on ASCII whitespace, and blank lines are ignored. ``word_chars`` counts the code
    points in words, ``n_dup_lines`` the lines that duplicate an earlier line, and
    ``n_repeat_words`` the words covered by a three-word window that occurs more than once. For
    languages not covered by ``STOP_WORDS``, pass their stop words or omit that rule.

    All measures are zero for null or empty text. Rows are evaluated independently, so duplicate
    rows, null ids and empty input need no special handling. Input columns with the same name as an
    added column are replaced.
    """
    return (
        documents.drop(*MEASURES, "failed_rules", "kept")
        .select(
            F.struct("*").alias("row"),
            _evaluate_rules(rules, stop_words).alias("verdict"),
        )
        .select("row.*", "verdict.*")
    )


def filter_by_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that ``assess_quality`` flags as ``kept``, with the schema unchanged."""
    return documents.where(_evaluate_rules(rules, stop_words)["kept"])


def _evaluate_rules(
    rules: Sequence[QualityRule], stop_words: Collection[str]
) -> Column:
    def apply_rules(measures: Column) -> Column:
        violations = F.array(
            *(F.when(rule.broken_by(measures), rule.name) for rule in rules)
        )
        failed_rules = F.filter(
            violations.cast("array<string>"), lambda name: name.isNotNull()
        )
        return F.struct(
            *(measures[name].alias(name) for name in MEASURES),
            failed_rules.alias("failed_rules"),
            (F.size(failed_rules) == 0).alias("kept"),
        )

    text = F.coalesce("text", F.lit(""))
    words_expr = F.regexp_extract_all(text, F.lit(f"[^{_WHITESPACE_CLASS}]+"), 0)
    lines_expr = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CLASS}]")
    )
    measures = let(
        words_expr,
        lambda words: let(
            lines_expr, lambda lines: _compute_measures(text, words, lines, stop_words)
        ),
    )
    return let(measures, apply_rules)


def _compute_measures(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    # Matching both the original and capitalized forms is much cheaper than lowercasing every word.
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    measures = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_windows(words),
        "n_stop_words": F.size(
            F.filter(words, lambda word: word.isin(stop_word_forms))
        ),
        "n_lines": F.size(lines),
        "n_bullet_lines": count_matching_lines(r"\A\s*[-*•]\s"),
        "n_ellipsis_lines": count_matching_lines(r"(\.\.\.|…)\s*\z"),
    }
    return F.struct(*(measures[name].cast("long").alias(name) for name in MEASURES))


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by a window (word n-gram) that occurs more than once.

    Candidates are found by sorting window hashes. Only those candidates are then sorted by their
    text, which rules out hash collisions.
    """

    def get_window_words(position: Column) -> list[Column]:
        return [words[position + offset] for offset in range(_WINDOW_WORDS)]

    def pack_window(_, position: Column) -> Column:
        return (
            F.shiftleft(F.xxhash64(*get_window_words(position)), _POSITION_BITS)
            + position
        )

    def unpack_window(packed: Column) -> Column:
        position = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_window_words(position)).alias("phrase"),
            position.alias("at"),
        )

    windows = F.transform(F.slice(words, _WINDOW_WORDS, F.size(words)), pack_window)
    candidates = _filter_recurring(
        windows, lambda packed: F.shiftright(packed, _POSITION_BITS)
    )
    repeated = _filter_recurring(
        F.transform(candidates, unpack_window), lambda window: window["phrase"]
    )
    covered_positions = F.transform(
        repeated["at"], lambda start: F.sequence(start, start + _WINDOW_WORDS - 1)
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _filter_recurring(items: Column, key_fn: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once.

    ``key_fn`` must return a prefix of the item's sort key so that equal keys sort next to each other.
    """

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key_fn(item) == key_fn(F.get(sorted_items, i - 1)))
            | (key_fn(item) == key_fn(F.get(sorted_items, i + 1))),
        )

    return let(F.sort_array(items), filter_adjacent_duplicates)
