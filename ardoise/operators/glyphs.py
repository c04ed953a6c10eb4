"""Assemble positioned words from the text strings drawn on a page.

A page may draw its text in any order and in arbitrary fragments, so words are reconstructed from
character positions. All steps are windows within one page, after a single shuffle of the strings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ardoise.operators.core.joins import repartition_for_fan_out
from ardoise.operators.lines import PAGE_KEYS

# In points: the maximum offset between adjacent top edges in a band, and the maximum gap in a word.
BAND_TOLERANCE = 3
GAP_TOLERANCE = 3


def _to_millionths(points: Column) -> Column:
    """Round to millionths of a point so float error cannot push exactly 3 points over tolerance."""
    return F.rint(points * 1e6)


def compute_character_positions(strings_df: DataFrame) -> DataFrame:
    """Return each ``char`` with its ``left``, ``right`` and ``top``, in millionths of a point."""
    exploded_chars = F.posexplode(
        F.arrays_zip(F.split("text", "").alias("char"), "widths")
    )
    run_window = Window.partitionBy(*PAGE_KEYS, "run_no").orderBy(
        "string_no", "char_no"
    )
    glyph_scale = F.col("em") / 1000
    width = F.col("drawn.widths") * glyph_scale
    advance = width - F.when(
        F.col("char_no") == 0, F.col("kerning") * glyph_scale
    ).otherwise(0)
    top = F.col("baseline") - F.col("size") * (1 + F.col("descent") / 1000)
    return (
        repartition_for_fan_out(strings_df, PAGE_KEYS)
        .select("*", exploded_chars.alias("char_no", "drawn"))
        .withColumn("end", F.col("x") + F.sum(advance).over(run_window))
        .select(
            *PAGE_KEYS,
            "string_no",
            "char_no",
            "drawn.char",
            _to_millionths(F.col("end") - width).alias("left"),
            _to_millionths(F.col("end")).alias("right"),
            _to_millionths(top).alias("top"),
        )
    )


def assemble_words(characters_df: DataFrame) -> DataFrame:
    """Group each page's characters into words, numbered top to bottom and then left to right.

    Characters are sorted by ``top`` and clustered into horizontal bands while neighbours are within
    tolerance. Within a band, a word ends at whitespace, which is dropped, or at a gap.
    """
    vertical_window = Window.partitionBy(*PAGE_KEYS).orderBy("top")
    reading_window = Window.partitionBy(*PAGE_KEYS).orderBy(
        "band", "left", "string_no", "char_no"
    )
    vertical_gap = F.col("top") - F.lag("top").over(vertical_window)
    horizontal_gap = F.col("left") - F.lag("right").over(reading_window)
    continues_word = (
        (F.col("band") == F.lag("band").over(reading_window))
        & ~F.lag("is_blank").over(reading_window)
        & (horizontal_gap <= GAP_TOLERANCE * 10**6)
    )
    sorted_chars = F.sort_array(
        F.collect_list(F.struct("left", "string_no", "char_no", "char"))
    )
    return (
        characters_df.withColumn("opens_band", vertical_gap > BAND_TOLERANCE * 10**6)
        .withColumn("band", F.count_if("opens_band").over(vertical_window))
        .withColumn("is_blank", F.col("char").rlike(r"(?U)\s"))
        .withColumn("opens_word", ~F.col("is_blank") & ~continues_word.eqNullSafe(True))
        .withColumn(
            "word_no", F.count_if("opens_word").over(reading_window).cast("int")
        )
        .where("NOT is_blank")
        .groupBy(*PAGE_KEYS, "word_no")
        .agg(
            F.array_join(sorted_chars["char"], "").alias("word"),
            (F.min("top") / 1e6).alias("top_pos"),
        )
    )
