"""Rule-based document filter: repetition counts and divergence from language references.

A document is rejected when it is too short or repeats itself, and otherwise
when its mix of character classes, or its use of common words, lies far from
that of every reference language.  The distance is the Jensen-Shannon distance
(base 2, 0 to 1).  References are the pooled counts over all given documents
of each language.  Everything runs on Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import stored

SPACES = r"\x20\x09-\x0D"
WINDOW_WORDS = 8

# Frequent function words of each reference language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "with"],
    "de": ["der", "die", "und", "den", "von", "zu", "das", "mit"],
    "es": ["el", "la", "de", "que", "los", "en", "se", "las"],
    "fr": ["le", "la", "de", "et", "les", "des", "que", "un"],
}
VOCABULARY = sorted({w for words in COMMON_WORDS.values() for w in words})

CHARACTER_CLASSES = ["lower", "upper", "digit", "punctuation", "symbol", "space", "other"]

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_WORDS_FOR_DISTANCE = 40
MAX_CLASS_DISTANCE = 0.26
MAX_WORD_DISTANCE = 0.26


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, rf"[{SPACES}]+"))


def _bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once: a one-element array binds it to a lambda's argument."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _pair_hashes(hashes: Column, step: int) -> Column:
    """Hashes of runs twice as long: entry i combines runs i and i + step."""
    return F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - step, F.lit(0))),
        lambda h, i: F.xxhash64(h, F.get(hashes, i + step)),
    )


def _has_repeats(values: Column) -> Column:
    return F.size(F.array_distinct(values)) < F.size(values)


def _covered_words(windows: Column) -> Column:
    """Words covered by windows that occur twice or more, from the array of window hashes.

    Sorting (hash, position) puts equal windows side by side; the positions of
    repeated windows, sorted again, each add the words up to the next one.
    """

    def starts(pairs: Column) -> Column:
        last = F.size(pairs) - 1
        again = F.filter(
            pairs,
            lambda x, k: ((k > 0) & (F.get(pairs, k - 1)["h"] == x["h"]))
            | ((k < last) & (F.get(pairs, k + 1)["h"] == x["h"])),
        )
        return F.array_sort(F.transform(again, lambda x: x["i"]))

    def total(at: Column) -> Column:
        full = F.lit(WINDOW_WORDS)
        steps = F.transform(at, lambda s, k: F.least(F.coalesce(F.get(at, k + 1) - s, full), full))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return _bound(_bound(ordered, starts), total)


def _repeated_words(words: Column) -> Column:
    """Words in 8-word windows found twice or more; texts without a repeated 4-word run stop early."""

    def by_fours(fours: Column) -> Column:
        eights = _bound(_pair_hashes(fours, 4), lambda w: F.when(_has_repeats(w), _covered_words(w)))
        return F.when(_has_repeats(fours), eights)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    fours = _bound(_bound(hashes, lambda h: _pair_hashes(h, 1)), lambda h: _pair_hashes(h, 2))
    return F.coalesce(_bound(fours, by_fours), F.lit(0)).cast("long")


def measure_documents(docs: DataFrame) -> DataFrame:
    """One row per document with the base counts and the two histograms the verdict needs.

    Columns: ``doc_id``, ``lang``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``class_counts`` (in the order of
    ``CHARACTER_CLASSES``) and ``word_counts`` (in the order of ``VOCABULARY``,
    then all other words).
    """
    df = docs.select("doc_id", "lang", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    df = df.withColumn("words", _words(F.col("text"))).select(
        "*",
        F.length(F.array_join("words", "")).alias("word_chars"),
        # What is left without lower-case letters and white space is short, so the other classes cost little.
        F.regexp_replace("text", rf"[a-z{SPACES}]+", "").alias("rest"),
        F.filter("words", lambda w: w.isin(VOCABULARY)).alias("common"),
        F.filter(F.split("text", "\n", -1), lambda line: line.rlike(rf"[^{SPACES}]")).alias("lines"),
    )
    rest = F.length("rest")

    def count(pattern: str) -> Column:
        return rest - F.length(F.regexp_replace("rest", pattern, ""))

    df = df.select(
        "*",
        count("[A-Z]+").alias("upper"),
        count("[0-9]+").alias("digit"),
        count(r"[.,;:!?'\"()-]+").alias("punctuation"),
        count(r"[#*$%&|<>]+").alias("symbol"),
    )
    classes = [
        F.col("word_chars") - rest, F.col("upper"), F.col("digit"), F.col("punctuation"), F.col("symbol"),
        F.length("text") - F.col("word_chars"),
        rest - F.col("upper") - F.col("digit") - F.col("punctuation") - F.col("symbol"),
    ]
    common = F.size("common")
    words = [common - F.size(F.array_remove("common", w)) for w in VOCABULARY]
    return df.select(
        "doc_id",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"),
        F.col("symbol").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"),
        F.array(*classes).alias("class_counts"),
        F.array(*words, F.size("words") - common).alias("word_counts"),
    )


def language_references(measured: DataFrame) -> dict[str, tuple[list[float], list[float]]]:
    """Pooled histograms of all measured documents for each language in ``COMMON_WORDS``.

    Returns language -> (character-class shares, common-word shares); languages
    without documents are absent.  At most one row per listed language reaches
    the caller.
    """
    width = {"class_counts": len(CHARACTER_CLASSES), "word_counts": len(VOCABULARY) + 1}
    sums = [F.sum(F.get(c, F.lit(i))).alias(f"{c}_{i}") for c, n in width.items() for i in range(n)]
    found = {}
    for row in measured.filter(F.col("lang").isin(list(COMMON_WORDS))).groupBy("lang").agg(*sums).collect():
        shares = []
        for c, n in width.items():
            counts = [row[f"{c}_{i}"] for i in range(n)]
            shares.append([x / max(sum(counts), 1) for x in counts])
        found[row["lang"]] = (shares[0], shares[1])
    return found


def js_distance(counts: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance between an array of counts and reference shares; null for all zeros."""
    total = F.aggregate(counts, F.lit(0), lambda a, b: a + b)

    def part(x: Column, mean: Column) -> Column:
        return F.when(x > 0, x * F.log2(x / mean)).otherwise(0.0)

    terms = F.zip_with(
        F.transform(counts, lambda c: c / total),
        F.array(*[F.lit(float(r)) for r in reference]),
        lambda p, q: part(p, (p + q) / 2) + part(q, (p + q) / 2),
    )
    divergence = F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2
    return F.when(total > 0, F.sqrt(F.greatest(divergence, F.lit(0.0))))


def judge_documents(
    docs: DataFrame,
    references: dict[str, tuple[list[float], list[float]]] | None = None,
    max_class_distance: float = MAX_CLASS_DISTANCE,
    max_word_distance: float = MAX_WORD_DISTANCE,
) -> DataFrame:
    """One row per document of ``docs`` (``doc_id``, ``text``, ``lang``) with its counts and verdict.

    Columns: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept``,
    ``class_distance``, ``word_distance`` (to the nearest reference).

    Words are runs of characters other than ASCII white space.  A null text
    counts as empty and fails as too short.  ``lang`` only says which
    documents a reference pools; a document is compared with every reference.
    Documents under ``MIN_WORDS_FOR_DISTANCE`` words, and all documents when
    no reference exists, are judged by the base rules alone.  Other columns of
    ``docs`` are ignored and repeated rows are judged one by one.  Equal
    8-word windows are found by their 64-bit hashes.
    """
    measured = stored(measure_documents(docs), "document-measures")
    if references is None:
        references = language_references(measured)

    def nearest(column: str, k: int) -> Column:
        distances = [js_distance(F.col(column), reference[k]) for reference in references.values()]
        return F.array_min(F.array(*distances)) if distances else F.lit(None).cast("double")

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    far = (F.col("n_words") >= MIN_WORDS_FOR_DISTANCE) & (
        F.coalesce(F.col("class_distance") > max_class_distance, F.lit(False))
        | F.coalesce(F.col("word_distance") > max_word_distance, F.lit(False))
    )
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        nearest("class_counts", 0).alias("class_distance"),
        nearest("word_counts", 1).alias("word_distance"),
    ).withColumn("kept", ~F.col("base_failed") & ~far)
