"""Text quality counts and ratios, computed over full texts with built-in Spark expressions.

Words are split on ASCII whitespace and lines on line feeds. All statistics are computed per row,
in near-linear time in the text length, and are 0 for null or empty text.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.columns import let, text_or_empty, with_struct_fields

WINDOW_WORDS = 3

# In Spark regular expressions, \s matches ASCII whitespace: space and code points 9 to 13.
_WORD = r"\S+"
_SYMBOL = r"[#*$%&|<>]"
_HAS_LETTER = r"\p{L}"
_SENTENCE_BREAK = r"[.!?]\s++\p{Lu}"
_FINISHED_LINE = r"[.!?。][\"'”’»)]?\s*+$"

# Maps each ratio to its (numerator, denominator); log_x means log1p(n_x).
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "words_per_sentence": ("n_words", "n_sentences"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "letterless_word_share": ("n_letterless_words", "n_words"),
    # The raw type-token ratio falls with text length; the ratio of logarithms is much more stable.
    "word_variety": ("log_distinct_words", "log_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "finished_line_share": ("n_finished_lines", "n_lines"),
}


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the ``text_statistics`` fields as columns, replacing any with the same names."""
    return with_struct_fields(docs, text_statistics(text_col))


def text_statistics(text_col: str, fields: Collection[str] | None = None) -> Column:
    """Return a struct of counts and ``RATIOS``, optionally limited to ``fields`` and their dependencies.

    Less obvious fields: ``word_chars`` counts code points in words; ``n_dup_lines`` non-blank lines
    that duplicate an earlier line; ``n_repeat_words`` words covered by a trigram that occurs more
    than once; ``n_marks`` characters other than letters, digits and whitespace.
    """

    def compute_statistics(text: Column) -> Column:
        parts = F.struct(
            F.regexp_extract_all(text, F.lit(_WORD), 0).alias("words"),
            F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")).alias(
                "lines"
            ),
            # Stripping lowercase letters and whitespace leaves a short string that is cheap to scan.
            F.regexp_replace(text, r"[a-z\s]+", "").alias("rest"),
        )
        return let(
            parts,
            lambda parsed: _with_ratios(
                _counts(text, parsed["words"], parsed["lines"], parsed["rest"]), fields
            ),
        )

    return let(text_or_empty(text_col), compute_statistics)


def _with_ratios(counts: dict[str, Column], fields: Collection[str] | None) -> Column:
    ratios = {
        name: terms
        for name, terms in RATIOS.items()
        if fields is None or name in fields
    }
    if fields is not None:
        required_fields = {
            "n_words",
            *fields,
            *(_count_field_name(term) for terms in ratios.values() for term in terms),
        }
        counts = {
            name: count for name, count in counts.items() if name in required_fields
        }

    def add_ratios(count_struct: Column) -> Column:
        def resolve_term(term: str) -> Column:
            return (
                count_struct[term]
                if term in counts
                else F.log1p(count_struct[_count_field_name(term)])
            )

        return F.struct(
            *(count_struct[name].alias(name) for name in counts),
            *(
                F.zeroifnull(F.try_divide(*map(resolve_term, terms))).alias(name)
                for name, terms in ratios.items()
            ),
        )

    return let(
        F.struct(*(count.cast("long").alias(name) for name, count in counts.items())),
        add_ratios,
    )


def _count_field_name(term: str) -> str:
    return term.replace("log_", "n_")


def _counts(
    text: Column, words: Column, lines: Column, stripped_text: Column
) -> dict[str, Column]:
    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": _count_matching_chars(stripped_text, _SYMBOL),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_letterless_words": F.size(
            F.filter(words, lambda word: ~word.rlike(_HAS_LETTER))
        ),
        "n_lines": F.size(lines),
        "n_finished_lines": F.size(
            F.filter(lines, lambda line: line.rlike(_FINISHED_LINE))
        ),
        "n_sentences": F.regexp_count(text, F.lit(_SENTENCE_BREAK))
        + F.least(F.size(words), F.lit(1)),
        "n_capitals": _count_matching_chars(stripped_text, r"\p{Lu}"),
        "n_digits": _count_matching_chars(stripped_text, r"\p{N}"),
        "n_exclamations": _count_matching_chars(stripped_text, "!"),
        "n_marks": _count_matching_chars(stripped_text, r"[^\p{L}\p{M}\p{N}]"),
    }


def _count_matching_chars(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, f"{pattern}++", ""))


def _count_repeated_words(words: Column) -> Column:
    """Count the word positions covered by repeated n-grams, sorting to make duplicates adjacent."""
    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (WINDOW_WORDS - 1), F.lit(0))
    )
    ngrams = F.transform(
        first_words,
        lambda _, start: F.struct(
            F.concat_ws(
                " ", *(words[start + offset] for offset in range(WINDOW_WORDS))
            ).alias("text"),
            start.alias("start"),
        ),
    )

    def find_duplicates(sorted_ngrams: Column) -> Column:
        return F.filter(
            sorted_ngrams,
            lambda ngram, i: (ngram["text"] == F.get(sorted_ngrams, i - 1)["text"])
            | (ngram["text"] == F.get(sorted_ngrams, i + 1)["text"]),
        )

    starts = let(F.sort_array(ngrams), find_duplicates)["start"]
    positions = F.transform(
        starts,
        lambda start: F.array(*(start + offset for offset in range(WINDOW_WORDS))),
    )
    return F.size(F.array_distinct(F.flatten(positions)))
