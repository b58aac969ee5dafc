"""Quality rules with a distribution test against each language.

Plain rules come first: a document needs enough words and must not repeat itself.
Those that pass are compared with their language. Two histograms of a document,
its classes of characters and its most common function words, are held against
typical histograms of the language by Jensen-Shannon distance, and a document that
lies too far from either is rejected. Short documents have noisy histograms, so each
comparison has a minimum length. Neither copies of a text nor one large source can
shift what is typical.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessella.llm.text import bind, words
from tessella.session import fresh_folder
from tessella.sources.sinks import stage

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
# Shorter documents are not compared.
MIN_WORDS_TO_COMPARE = 50
# Largest distances for a very long document, and what is added over the root of
# the number of words, because histograms of short documents scatter more.
MAX_CHARACTER_DISTANCE, CHARACTER_SCATTER = 0.2, 0.6
MAX_WORD_DISTANCE, WORD_SCATTER = 0.15, 1.5
# Sources are dealt into so many groups, which bounds the values that a median is taken of.
SOURCE_GROUPS = 1024

# The commonest function words of each language.
FUNCTION_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "en": "the of and to in a is that for it as was with be by on not he this are".split(),
    "es": "de la que el en y a los se del las un por con una su para es al lo".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur".split(),
}
# Character classes, each as what remains of a text once everything else is removed.
CHARACTER_CLASSES = {
    "capitals": r"[^\p{Lu}]+",
    "digits": r"[^0-9]+",
    "stops": r"[^.,;:!?'\"()\-]+",
    "symbols": r"[\p{L}\p{M}\p{N}\s.,;:!?'\"()\-]+",
    "spaces": r"[^\x20\x09-\x0D]+",
}
SYMBOLS = r"[^#*$%&|<>]+"


def _left_after_removing(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, "")).cast("bigint")


def _windows(hashes: Column, width: int = 1) -> Column:
    """A hash of every window of 8 words, made of two windows of half the length at each step.

    ``hashes`` are those of windows of ``width`` words, one from each word on.
    """
    if width == REPEAT_WINDOW:
        n = F.size(hashes) - (REPEAT_WINDOW - 1)
        return F.when(n > 0, F.slice(hashes, F.lit(1), n))
    wider = F.transform(hashes, lambda h, k: F.xxhash64(h, F.get(hashes, k + width)))
    return bind(wider, lambda wider: _windows(wider, 2 * width))


def _starts_of_repeats(windows: Column) -> Column:
    """Ascending positions of the windows whose hash occurs twice or more."""

    def repeated(ordered: Column) -> Column:
        def same(one: Column, k: Column) -> Column:
            return F.coalesce(F.get(ordered, k)["h"] == one["h"], F.lit(False))

        marked = F.transform(
            ordered, lambda w, k: F.when(same(w, k + 1) | ((k > 0) & same(w, F.greatest(k - 1, F.lit(0)))), w["k"])
        )
        return F.sort_array(F.filter(marked, lambda k: k.isNotNull()))

    return bind(F.sort_array(F.transform(windows, lambda h, k: F.struct(h.alias("h"), k.alias("k")))), repeated)


def _covered_words(starts: Column) -> Column:
    """Words covered by windows that begin at the given ascending positions."""
    width = F.lit(REPEAT_WINDOW)
    gaps = F.transform(starts, lambda at, k: F.least(width, F.coalesce(F.get(starts, k + 1) - at, width)))
    return F.aggregate(gaps, F.lit(0).cast("bigint"), lambda total, gap: total + gap)


def _repeated_words(split: Column) -> Column:
    """Words inside windows that occur twice or more; most texts have none and stop at the count."""

    def covered(windows: Column) -> Column:
        repeats = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(repeats, bind(_starts_of_repeats(windows), _covered_words)).otherwise(F.lit(0).cast("bigint"))

    counted = bind(F.transform(split, lambda w: F.xxhash64(w)), lambda hashes: bind(_windows(hashes), covered))
    return F.coalesce(counted, F.lit(0).cast("bigint"))


def _function_words(split: Column, lang: Column) -> Column:
    """How often each of the language's function words occurs; null for languages not listed."""
    listed = F.lit(None).cast("array<string>")
    for name, known in FUNCTION_WORDS.items():
        listed = F.when(lang == name, F.array(*map(F.lit, known))).otherwise(listed)

    def counts(known: Column) -> Column:
        places = F.transform(split, lambda w: F.array_position(known, F.lower(w)))
        found = F.filter(places, lambda k: k > 0)
        return bind(found, lambda found: F.transform(
            known, lambda _, at: F.size(F.filter(found, lambda k: k == at + 1)).cast("bigint")
        ))

    return bind(listed, counts)


def measures(docs: DataFrame) -> DataFrame:
    """Counts of every document, and its two histograms.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``; null text counts as empty.
    ``n_repeat_words`` counts words inside windows of 8 words that occur twice or
    more in the document. Windows are compared by 64-bit hashes.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def of_words(split: Column) -> Column:
        return F.struct(
            F.size(split).cast("bigint").alias("n_words"),
            F.length(F.array_join(split, "")).cast("bigint").alias("word_chars"),
            _repeated_words(split).alias("n_repeat_words"),
            _function_words(split, F.col("lang")).alias("function_words"),
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    repeated_lines = bind(lines, lambda lines: (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint"))
    counted = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "lang", bind(words(text), of_words).alias("_w"),
        _left_after_removing(text, SYMBOLS).alias("n_symbols"), repeated_lines.alias("n_dup_lines"),
        F.array(*[_left_after_removing(text, p) for p in CHARACTER_CLASSES.values()]).alias("characters"),
        F.length(text).cast("bigint").alias("length"), F.xxhash64(text).alias("text_hash"),
        F.pmod(F.xxhash64("source"), F.lit(SOURCE_GROUPS)).cast("int").alias("source_group"),
    )
    return counted.select(
        "doc_id", "lang", "_w.*", "n_symbols", "n_dup_lines", "characters", "length", "text_hash", "source_group"
    )


def _shares(counts: str, total: Column) -> Column:
    """Counts as shares of ``total``, with the share of everything else at the end; null when there is nothing."""
    listed = F.aggregate(counts, F.lit(0).cast("bigint"), lambda total, c: total + c)
    shares = F.transform(F.concat(counts, F.array(total - listed)), lambda c: c / total)
    return F.when(total > 0, shares)


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms, from 0 (equal) to 1 (nothing shared)."""

    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(F.lit(0.0))

    total = F.aggregate(F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x)), F.lit(0.0), lambda total, x: total + x)
    return F.sqrt(F.greatest(F.lit(0.0), total / 2))


def _each(summary: Callable[[Column], Column], column: str, length: int) -> Column:
    """An array column summed up place by place."""
    return F.array(*[summary(F.get(column, F.lit(k))) for k in range(length)]).alias(column)


def _typical(comparable: DataFrame) -> DataFrame:
    """The typical histograms of each language, ``lang, _characters, _common_words``.

    Every distinct text counts once, the texts of a source are averaged, and the median
    over the sources is taken.
    """
    lengths = {"characters": len(CHARACTER_CLASSES) + 1, "common_words": len(FUNCTION_WORDS["en"]) + 1}
    # Copies have equal histograms, so these can be part of the key.
    texts = comparable.groupBy("lang", "text_hash", *lengths).agg(F.min("source_group").alias("source_group"))
    sources = texts.groupBy("lang", "source_group").agg(*[_each(F.avg, c, n) for c, n in lengths.items()])
    medians = sources.groupBy("lang").agg(*[_each(F.median, c, n) for c, n in lengths.items()])

    def whole(column: str) -> Column:
        # Medians of shares need not add up to 1.
        total = F.aggregate(column, F.lit(0.0), lambda total, x: total + x)
        return bind(total, lambda total: F.transform(column, lambda x: x / total)).alias(f"_{column}")

    return medians.select("lang", *map(whole, lengths))


def judge(docs: DataFrame) -> DataFrame:
    """One verdict per row: its counts, ``base_failed``, both distances and ``kept``.

    What is typical of a language comes from its documents that pass the plain
    rules and are long enough to compare. Documents in other or unknown
    languages, and short ones, are judged by the plain rules only; their distances
    are null. Repeated rows are judged alike; an empty table gives no rows.
    """
    measured = stage(measures(docs), fresh_folder(docs.sparkSession, "document-measures")).withColumns({
        "characters": _shares("characters", F.col("length")),
        "common_words": _shares("function_words", F.col("n_words")),
    })
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    comparable = ~F.col("base_failed") & (F.col("n_words") >= MIN_WORDS_TO_COMPARE)
    references = _typical(measured.where(comparable & F.col("lang").isin(*FUNCTION_WORDS)))
    # One row for each language listed above.
    compared = measured.join(F.broadcast(references), "lang", "left").withColumns({
        "character_distance": F.when(comparable, js_distance(F.col("characters"), F.col("_characters"))),
        "word_distance": F.when(comparable, js_distance(F.col("common_words"), F.col("_common_words"))),
    })
    root = F.sqrt("n_words")
    far = (F.col("character_distance") > MAX_CHARACTER_DISTANCE + CHARACTER_SCATTER / root) | (
        F.col("word_distance") > MAX_WORD_DISTANCE + WORD_SCATTER / root
    )
    return compared.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~F.coalesce(far, F.lit(False))).alias("kept"),
        "character_distance", "word_distance",
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that :func:`judge` keeps, with all their columns; rows without an id are left out."""
    kept = judge(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)
