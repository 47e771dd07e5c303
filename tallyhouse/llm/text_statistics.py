"""Document-level text statistics, computed with per-row expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    xxhash64,
)

from tallyhouse.functions.basics import make_struct
from tallyhouse.llm.columns import (
    WORD_PATTERN,
    unnest_columns,
    nest_columns,
    let,
    null_to_empty,
    split_words,
)

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

_WINDOW_WORDS = 3
_START_BITS = 31


def _count_characters(text: Column, character_class: str) -> Column:
    return length(regexp_replace(text, f"[^{character_class}]+", ""))


def _filter_duplicated_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items with a duplicate ``key``. Sorting the items must also sort them by key."""

    def filter_sorted(sorted_items: Column) -> Column:
        def has_duplicate(item: Column, index: Column) -> Column:
            return key(item).isin(
                key(get(sorted_items, index - 1)), key(get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, has_duplicate)

    return let(sort_array(items), filter_sorted)


def _repeated_ngram_starts(tokens: Column) -> Column:
    """Return the sorted start indices of repeated n-grams of ``_WINDOW_WORDS`` words.

    Integers sort much faster than strings, so each n-gram is first packed into a long with a short
    hash in the high bits and its start in the low bits. Only hash matches are compared exactly.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(_WINDOW_WORDS)]

    def pack_ngram(_: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), _START_BITS).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_START_BITS - 1).cast("int")
        return make_struct(run=concat_ws(" ", *get_ngram(start)), start=start)

    start_tokens = F.slice(
        tokens, 1, greatest(size(tokens) - _WINDOW_WORDS + 1, lit(0))
    )
    candidates = _filter_duplicated_items(
        transform(start_tokens, pack_ngram),
        lambda packed: shiftright(packed, _START_BITS),
    )
    duplicates = _filter_duplicated_items(
        transform(candidates, unpack_ngram), lambda ngram: ngram["run"]
    )
    return sort_array(duplicates["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the sorted ``starts``, counting overlaps once."""
    word_counts = transform(
        starts,
        lambda start, index: least(get(starts, index + 1) - start, lit(_WINDOW_WORDS)),
    )
    return aggregate(word_counts, lit(0), lambda total, count: total + count)


def _compute_statistics(text: Column, tokens: Column, lines: Column) -> Column:
    counts = (
        size(tokens),
        length(concat_ws("", tokens)),
        _count_characters(text, "#*$%&|<>"),
        size(lines) - size(array_distinct(lines)),
        let(_repeated_ngram_starts(tokens), _count_covered_words),
        size(lines),
        _count_characters(text, r"\p{Lu}"),
    )
    return make_struct(
        **{name: n.cast("long") for name, n in zip(STATISTICS, counts, strict=True)}
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the statistics used by the quality rules. All are 0 for a null or empty ``text``.

    - ``n_words`` and ``word_chars``: word count and total word length in code points.
    - ``n_symbols`` and ``n_capitals``: characters in ``#*$%&|<>``, and upper-case letters.
    - ``n_lines`` and ``n_dup_lines``: lines containing a word, and duplicates of an earlier line.
    - ``n_repeat_words``: words covered by any trigram that occurs more than once.
    """
    text = null_to_empty("row.text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = make_struct(tokens=split_words(text), lines=lines)
    counts = let(
        tokenized, lambda doc: _compute_statistics(text, doc["tokens"], doc["lines"])
    )
    # The generator blocks predicate pushdown, so downstream filters do not recompute the counts.
    return unnest_columns(
        nest_columns(docs).select("row", inline(array(counts))), *STATISTICS
    )
