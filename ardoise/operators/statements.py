"""Parse the words extracted from statements into movements, ledgers and reconciliation results.

A statement is parsed top to bottom. The first header starts its movement section and the first
closing line ends the statement; later lines are ignored. The opening balance is the last one stated
up to that point, or 0 if there is none.

No step collects a whole statement into one partition. Lines are parsed in blocks of pages, each
block is reduced to one summary row, and the summaries are scanned per statement and joined back on
the block key.
"""

from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ardoise.functions import grammar, labels
from ardoise.functions.dates import parse_iso_date
from ardoise.functions.money import MONEY_TYPE, money_sum, is_negligible
from ardoise.functions.text import strip
from ardoise.operators.core.blocks import (
    BLOCK_COLUMN,
    key_first,
    key_last,
    previous_non_null,
    row_number,
    running_sum,
    scan_summaries,
)
from ardoise.operators.core.joins import materialize_if_shuffled, skew_join
from ardoise.operators.core.sizes import has_huge_source
from ardoise.operators.lines import (
    READING_ORDER,
    STATEMENT_KEYS,
    group_words_into_lines,
)
from ardoise.operators.offsets import mark_suppressed
from ardoise.sources.scratch import materialize

_BLOCK_KEYS = [*STATEMENT_KEYS, BLOCK_COLUMN]
_BOUNDS_COLUMNS = ["statement_id", "header_no", "closing_no", "opening", "closing"]
_STATED_COLUMNS = ["header_no", "opening", "closing"]
# Keep dated lines, section markers and each block's last line, which gives its line count. A filter
# re-evaluates every derived column it references, so this one avoids the parsed movement fields.
_IS_RELEVANT_LINE_EXPR = (
    "is_dated OR ends_block OR closes OR is_header OR opens_with IS NOT NULL"
)


def _parse_lines(words: DataFrame, head_lines: int = 0) -> DataFrame:
    """Parse each line using only its own block, and add ``place``, its row number in that block."""
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy(*READING_ORDER)
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    line = F.col("line_text")
    fields = F.col("fields")
    is_closing = F.col("closes")
    no_prior_closing = F.col("closings_before") == 0
    is_opening = no_prior_closing & grammar.is_opening(line)
    return (
        group_words_into_lines(words)
        .withColumn("closes", grammar.is_closing(line))
        .withColumns(
            {
                "place": F.row_number().over(block_window),
                "ends_block": F.lead("page_no").over(block_window).isNull(),
                "closings_before": F.count_if(is_closing).over(preceding_window),
            }
        )
        .withColumn("is_dated", grammar.starts_with_date(line))
        .withColumn(
            "fields", F.when(F.col("is_dated"), grammar.extract_movement_fields(line))
        )
        .withColumns(
            {
                **grammar.cast_movement_fields(fields),
                "is_header": no_prior_closing & grammar.is_header(line),
                "opens_with": F.when(is_opening, grammar.parse_stated_balance(line)),
                "closes_with": F.when(is_closing, grammar.parse_stated_balance(line)),
                "unreadable_text": F.when(fields[0] == "", strip(line)),
                "head_text": F.when(F.col("place") <= head_lines, line),
            }
        )
        .withColumns(
            {**labels.keyword_flags(), "total": labels.apply_label_sign("raw_total")}
        )
        .drop("line_text", "line_top", "fields", "closings_before")
    )


def _sections(lines: DataFrame) -> DataFrame:
    """Return one row per block with its line offset and its statement's section bounds."""
    position = F.col("place")
    closing_position = F.when(F.col("closes"), position)
    block_summaries = lines.groupBy(*_BLOCK_KEYS).agg(
        F.max(position).alias("line_count"),
        F.min(F.when(F.col("is_header"), position)).alias("header_place"),
        F.min(closing_position).alias("closing_place"),
        F.min_by("closes_with", closing_position).alias("closes_with"),
        F.max_by("opens_with", F.when(F.isnotnull("opens_with"), position)).alias(
            "opens_with"
        ),
    )

    scan_blocks = partial(
        scan_summaries, keys=STATEMENT_KEYS, huge=has_huge_source(lines)
    )
    with_offsets = scan_blocks(
        block_summaries,
        lines_so_far=running_sum("line_count"),
        closed_at=previous_non_null("closing_place"),
    ).withColumn("lines_before", F.expr("lines_so_far - line_count"))

    def null_after_closing(sql_expr: str) -> Column:
        return F.expr(f"if(closed_at IS NULL, {sql_expr}, NULL)")

    with_bounds = scan_blocks(
        with_offsets,
        header_no=key_first(null_after_closing("lines_before + header_place")),
        closing_no=key_first(null_after_closing("lines_before + closing_place")),
        opening=key_last(null_after_closing("opens_with")),
        closing=key_first(null_after_closing("closes_with")),
    )
    return with_bounds.fillna(0, ["opening"]).select(
        *_BOUNDS_COLUMNS, BLOCK_COLUMN, "lines_before"
    )


def _bounds(sections: DataFrame) -> DataFrame:
    return sections.where("lines_before = 0").select(*_BOUNDS_COLUMNS)


def find_section_bounds(words: DataFrame) -> DataFrame:
    """Return each statement's header and closing line numbers and its stated balances.

    Equivalent to ``ParsedStatements(words).bounds``, without the cost of parsing the movements.
    """
    return _bounds(_sections(_parse_lines(words)))


class ParsedStatements:
    """A set of statements, parsed once, and the DataFrames derived from them.

    ``head_lines`` is the number of leading lines per statement to include in ``extraction_log``.
    If it is None, the log is unavailable and title and footer lines are dropped.
    ``only`` selects the statements to keep. It is applied per block to avoid shuffling the words.
    """

    def __init__(
        self,
        words: DataFrame,
        head_lines: int | None = None,
        only: DataFrame | None = None,
    ):
        self._head_lines = head_lines
        lines = _parse_lines(words, head_lines or 0)
        lines = materialize(
            lines.where(_IS_RELEVANT_LINE_EXPR) if head_lines is None else lines
        )
        sections = _sections(lines)
        if only is not None:
            sections = skew_join(
                materialize(sections),
                only,
                STATEMENT_KEYS,
                "left_semi",
                by=[BLOCK_COLUMN],
            )
        self._sections = materialize(sections)
        lines_with_bounds = lines.join(self._sections, _BLOCK_KEYS)
        self._lines = lines_with_bounds.withColumn(
            "line_no", F.col("lines_before") + F.col("place")
        )
        self._in_section = F.expr(
            "line_no > header_no AND (closing_no IS NULL OR line_no < closing_no)"
        )
        self._unreadable = self._lines.where(
            self._in_section & F.isnotnull("unreadable_text")
        )

    @property
    def bounds(self) -> DataFrame:
        """Each statement's header and closing line numbers and its stated balances."""
        return _bounds(self._sections)

    @cached_property
    def movements(self) -> DataFrame:
        """The parsed dated lines of the movement sections, with block ids as in ``assign_blocks``.

        ``raw_total`` is the amount as printed and ``total`` is the amount signed by its label. Each
        row also includes its label flags and its statement's ``opening`` balance.
        """
        return self._lines.where(self._in_section & F.isnotnull("raw_total")).select(
            *_BLOCK_KEYS,
            "line_no",
            "date_text",
            parse_iso_date("date_text").alias("entry_date"),
            "libelle",
            "raw_total",
            "total",
            *labels.FLAG_COLUMNS,
            "printed_balance",
            "opening",
        )

    @cached_property
    def rejected(self) -> DataFrame:
        """The dated lines of the movement sections that failed to parse, with the reason."""
        text = F.col("unreadable_text")
        return self._unreadable.select(
            "statement_id",
            "line_no",
            text.alias("line_text"),
            grammar.rejection_reason(text).alias("reason"),
        )

    @cached_property
    def effects(self) -> DataFrame:
        """The movements with their ``suppressed`` flag and their ``effect`` on the balance."""
        movements = materialize_if_shuffled(self.movements, self._sections)
        return mark_suppressed(movements, STATEMENT_KEYS, "line_no", printed=True)

    @cached_property
    def _block_totals(self) -> DataFrame:
        """Per-block totals, computed once and shared by ``ledger`` and ``reconciliation``."""
        parsed_rows = self.effects.select(*_BLOCK_KEYS, "effect")
        rejected_rows = self._unreadable.selectExpr(*_BLOCK_KEYS, "true AS unread")
        return materialize(
            self._sections.unionByName(parsed_rows, allowMissingColumns=True)
            .unionByName(rejected_rows, allowMissingColumns=True)
            .groupBy(*_BLOCK_KEYS)
            .agg(
                *(F.max(name).alias(name) for name in _STATED_COLUMNS),
                F.count("effect").alias("row_count"),
                F.count("unread").alias("rejected_count"),
                money_sum("effect").alias("moved"),
            )
        )

    @cached_property
    def ledger(self) -> DataFrame:
        """The movements with their sequence number ``seq`` and running balance ``solde``."""
        running_totals = {
            "rows_so_far": running_sum("row_count"),
            "moved_so_far": running_sum("moved"),
        }
        block_offsets = (
            scan_summaries(
                self._block_totals,
                STATEMENT_KEYS,
                has_huge_source(self._lines),
                **running_totals,
            )
            .where("rows_so_far > row_count")
            .selectExpr(
                *_BLOCK_KEYS,
                "rows_so_far - row_count AS rows_before",
                "moved_so_far - moved AS moved_before",
            )
        )
        block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("line_no")
        cumulative_effect = running_sum("effect").within_block(
            "moved_before", block_window
        )
        with_offsets = self.effects.repartition(*_BLOCK_KEYS).join(
            block_offsets, _BLOCK_KEYS, "left"
        )
        return with_offsets.select(
            "statement_id",
            "line_no",
            row_number().within_block("rows_before", block_window).alias("seq"),
            "date_text",
            "libelle",
            "total",
            "suppressed",
            (F.col("opening") + cumulative_effect).cast(MONEY_TYPE).alias("solde"),
        )

    @cached_property
    def reconciliation(self) -> DataFrame:
        """Each statement's bounds, row counts and closing balance reconciliation status."""
        computed_closing = (F.col("opening") + F.col("moved")).cast(MONEY_TYPE)
        difference = (computed_closing - F.col("closing")).cast(MONEY_TYPE)
        return (
            self._block_totals.groupBy(*STATEMENT_KEYS)
            .agg(
                *(F.max(name).alias(name) for name in _STATED_COLUMNS),
                *(
                    F.sum(name).alias(name)
                    for name in ("row_count", "rejected_count", "moved")
                ),
            )
            .select(
                "statement_id",
                "header_no",
                "row_count",
                "rejected_count",
                "opening",
                computed_closing.alias("closing_computed"),
                F.col("closing").alias("closing_printed"),
                difference.alias("difference"),
                _reconciliation_status(difference).alias("status"),
            )
        )

    @property
    def extraction_log(self) -> DataFrame:
        """Each statement's extraction counts, leading lines and first label."""
        if self._head_lines is None:
            raise ValueError("the extraction log needs statements read with head_lines")
        is_parsed = self._in_section & F.isnotnull("raw_total")
        head_line = F.when(
            F.col("line_no") <= self._head_lines, F.struct("line_no", "head_text")
        )
        return self._lines.groupBy(*STATEMENT_KEYS).agg(
            F.count_distinct("page_no").alias("page_count"),
            F.sum("word_count").alias("word_count"),
            F.count("*").alias("line_count"),
            F.count_if(is_parsed).alias("parsed_count"),
            F.count_if(self._in_section & F.isnotnull("unreadable_text")).alias(
                "rejected_count"
            ),
            F.array_join(
                F.sort_array(F.collect_list(head_line))["head_text"], "\n"
            ).alias("head_text"),
            F.min_by("libelle", F.when(is_parsed, F.col("line_no"))).alias(
                "first_label"
            ),
        )


def _reconciliation_status(difference: Column) -> Column:
    return (
        F.when(difference.isNull(), "no_closing")
        .when(is_negligible(difference), "balanced")
        .otherwise("unbalanced")
    )
