"""Counts and ratios that tell prose from junk. They are computed row by row, with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.columns import let
from smeltery.llm.documents import WORD_PATTERN, select_id_and_text, extract_words

REPEAT_WINDOW = 8
# The characters that each count is of.
CHARACTER_COUNTS = {
    "n_symbols": r"#*$%&|<>",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"0-9",
    "n_exclamations": r"!?",
}
# The dividend and the divisor of each ratio.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "exclamation_share": ("n_exclamations", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """Per document: `doc_id`, the `CHARACTER_COUNTS`, the `RATIOS` (0 where the divisor is), and these counts.

    * `n_words`, `n_distinct_words`, and `word_chars`, the code points in words.
    * `n_lines`, the lines with a word, and `n_dup_lines`, those that equal an earlier one.
    * `n_repeat_words`, the words in a window of `REPEAT_WINDOW` words that the text has twice or more.

    All are 0 for a null or empty text.
    """
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    characters = (
        F.length(F.regexp_replace(text, f"[^{members}]+", "")).alias(name)
        for name, members in CHARACTER_COUNTS.items()
    )
    # As the result of a generator, a struct is computed once, however its fields are used or filtered on.
    counts = (
        select_id_and_text(docs)
        .select("*", F.inline(F.transform(F.array(extract_words(text)), _word_counts)))
        .select("*", F.inline(F.transform(F.array(lines), _line_counts)), *characters)
        .drop("text")
    )
    ratios = {
        name: F.col(part) / F.greatest(whole, F.lit(1))
        for name, (part, whole) in RATIOS.items()
    }
    return counts.select(
        *(F.col(name).cast("long") for name in counts.columns)
    ).withColumns(ratios)


def _word_counts(words: Column) -> Column:
    return F.struct(
        F.size(words).alias("n_words"),
        F.size(F.array_distinct(words)).alias("n_distinct_words"),
        F.length(F.array_join(words, "")).alias("word_chars"),
        _count_repeated_words(words).alias("n_repeat_words"),
    )


def _line_counts(lines: Column) -> Column:
    repeats = F.size(lines) - F.size(F.array_distinct(lines))
    return F.struct(F.size(lines).alias("n_lines"), repeats.alias("n_dup_lines"))


def _count_repeated_words(words: Column) -> Column:
    """Hashes rule out most texts cheaply. In the others the windows themselves are sorted and compared."""
    count = F.size(words) - REPEAT_WINDOW + 1
    starts = F.sequence(F.lit(0), count - 1)

    def window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def spelled(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    def repeated_starts(ranked: Column) -> Column:
        def has_twin(entry: Column, rank: Column) -> Column:
            return entry["words"].isin(
                F.get(ranked, rank - 1)["words"], F.get(ranked, rank + 1)["words"]
            )

        return F.sort_array(F.filter(ranked, has_twin)["start"])

    def covered(repeats: Column) -> Column:
        fresh = F.transform(
            repeats,
            lambda start, at: F.least(
                F.lit(REPEAT_WINDOW), start - F.get(repeats, at - 1)
            ),
        )
        return F.aggregate(fresh, F.lit(0), lambda total, more: total + more)

    distinct = F.size(
        F.array_distinct(F.transform(starts, lambda start: F.xxhash64(*window(start))))
    )
    exact = let(
        let(F.sort_array(F.transform(starts, spelled)), repeated_starts), covered
    )
    return F.when(count < 2, 0).when(distinct == count, 0).otherwise(exact)
