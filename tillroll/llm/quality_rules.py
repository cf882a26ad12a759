"""Quality rules: repetition and length checks, and unusual letter or word use.

A document's shares of character classes and of its language's commonest words
are compared with those of all documents of the language by Jensen-Shannon
distance.  Which words those are is counted in the documents themselves.
Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.decontamination import BETWEEN_WORDS, bound, shingles
from tillroll.llm.tables import written

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
SENTENCE_MARKS = ".,;:!?'\"()"

#: Commonest words of a language that are compared.
COMMON_WORDS = 8

#: Below these lengths the shares of a text say too little to judge it by.
LEAST_CHARACTERS = 200
LEAST_WORDS = 50
#: Greatest distances, from 0 to 1, of a document that is kept.
FURTHEST_CHARACTERS = 0.3
FURTHEST_WORDS = 0.2
#: A short text strays further by chance: this over the root of its words is added to the greatest word distance.
CHANCE = 2.0


def _count_of(text: Column, characters: str) -> Column:
    return F.char_length(F.regexp_replace(text, f"[^{characters}]+", ""))


def repeated_words(ws: Column) -> Column:
    """Words in three-word windows that a text holds twice or more, the first included."""
    def counted(triples: Column) -> Column:
        def covered(placed: Column) -> Column:
            def again(x: Column, k: Column) -> Column:
                return ((x["hash"] == F.get(placed, k - 1)["hash"]) & (k > 0)) | \
                    F.coalesce(x["hash"] == F.get(placed, k + 1)["hash"], F.lit(False))

            starts = F.array_sort(F.transform(F.filter(placed, again), lambda x: x["at"]))
            none = F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n"))
            return F.aggregate(starts, none, lambda s, p: F.struct(
                (p + 3).alias("upto"), (s["n"] + p + 3 - F.greatest(p, s["upto"])).alias("n")))["n"]

        placed = F.array_sort(F.transform(triples, lambda h, k: F.struct(h.alias("hash"), k.alias("at"))))
        return F.when(F.size(F.array_distinct(triples)) == F.size(triples), F.lit(0)).otherwise(bound(placed, covered))

    return F.when(F.size(ws) < 4, F.lit(0)).otherwise(
        bound(F.slice(shingles(ws), F.lit(1), F.greatest(F.size(ws) - 2, F.lit(0))), counted))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    return bound(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept)))


def common_words(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """The commonest words of each ``language``, ``common``, in lower case and without punctuation."""
    language = F.coalesce(docs[language_column].cast("string"), F.lit(""))
    split = F.split(F.lower(docs[text_column].cast("string")), BETWEEN_WORDS)
    counted = docs.select(language.alias("language"), F.explode(split).alias("word")).filter("word != ''").groupBy("language", "word").count()
    # a language's vocabulary is split by hash and only the first few words of each part are compared
    part = F.pmod(F.xxhash64("word"), F.lit(64)).alias("part")
    first = counted.select("language", part, F.struct((-F.col("count")).alias("order"), "word").alias("w"))
    for keys in (["language", "part"], ["language"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("w"))
        first = first.withColumn("place", place).filter(F.col("place") <= COMMON_WORDS)
    return first.groupBy("language").agg(F.array_sort(F.collect_list("w")).alias("w")).select("language", F.col("w.word").alias("common"))


def _common_counts(text: Column, common: Column) -> Column:
    """How often each of the ``common`` words stands in ``text``, and the number of other words.

    Every word gets a space of its own on either side, so that cutting a word
    out shortens the text by its length and two.
    """
    def without(spaced: Column, cut: Column) -> Column:
        return F.char_length(spaced) - F.char_length(F.replace(spaced, cut, F.lit("")))

    def counts(spaced: Column) -> Column:
        def number_of(rank: int) -> Column:
            word = F.concat(F.lit(" "), F.get(common, F.lit(rank)), F.lit(" "))
            return F.coalesce((without(spaced, word) / F.char_length(word)).cast("int"), F.lit(0))

        total = F.when(F.char_length(spaced) > 2, (without(spaced, F.lit(" ")) / 2).cast("int")).otherwise(F.lit(0))
        return bound(F.array(*map(number_of, range(COMMON_WORDS))), lambda found: F.array_append(
            found, total - F.aggregate(found, F.lit(0), lambda a, x: a + x)))

    spaced = F.btrim(F.regexp_replace(F.lower(text), BETWEEN_WORDS, "  "))
    return bound(F.concat(F.lit(" "), spaced, F.lit(" ")), counts)


def text_statistics(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """The word, symbol and repetition counts of each row's text, and its two histograms.

    The other columns come along in the struct ``row``.
    """
    listed = written(common_words(docs, text_column, language_column), "common-words")
    text = F.coalesce(docs[text_column].cast("string"), F.lit(""))
    language = F.coalesce(docs[language_column].cast("string"), F.lit(""))
    docs = docs.select(F.struct(*[docs[c] for c in docs.columns if c != text_column]).alias("row"), text.alias("text"), language.alias("language")) \
        .join(listed, "language", "left")
    text = F.col("text")

    def measured(ws: Column) -> Column:
        return F.struct(
            F.size(ws).cast("long").alias("n_words"),
            F.char_length(F.array_join(ws, "")).cast("long").alias("word_chars"),
            repeated_words(ws).cast("long").alias("n_repeat_words"))

    counted = docs.select(
        "row", "language",
        F.char_length(text).alias("length"), (F.octet_length(text) - F.char_length(text)).alias("wide"),
        _count_of(text, "A-Z").alias("capitals"), _count_of(text, "0-9").alias("digits"),
        _count_of(text, SYMBOLS).cast("long").alias("n_symbols"), _count_of(text, SENTENCE_MARKS).alias("marks"),
        repeated_lines(text).cast("long").alias("n_dup_lines"),
        _common_counts(text, F.col("common")).alias("common"),
        bound(F.array_remove(F.split(text, f"[{SPACE}]+"), ""), measured).alias("w"))
    classes = [F.col("capitals"), F.col("digits"), F.col("n_symbols"), F.col("marks"), F.col("length") - F.col("w.word_chars"), F.col("wide")]
    return counted.select(
        "row", "language", "n_symbols", "n_dup_lines", "w.*",
        F.array(*[c.cast("double") for c in [*classes, F.greatest(F.col("length") - sum(classes[1:], classes[0]), F.lit(0))]]).alias("characters"),
        F.transform("common", lambda x: x.cast("double")).alias("common"))


def shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return bound(total, lambda t: F.transform(counts, lambda x: F.when(t > 0, x / t).otherwise(F.lit(0.0))))


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2) of two histograms of shares: 0 for equal, 1 for disjoint ones."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(F.lit(0.0))

    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))


def judged(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """Judge every row by the quality rules.

    The text is replaced by its statistics (which also replace columns of
    their names), ``character_distance`` and ``word_distance`` (null where the
    text is too short to tell),
    ``base_failed`` (fewer than 50 words, or over half of them in repeated
    three-word windows) and ``kept``.  A null text counts as empty and fails;
    rows without a language are compared with one another.
    """
    found = written(text_statistics(docs, text_column, language_column), "text-statistics")
    size_of = {"characters": 7, "common": COMMON_WORDS + 1}
    reference = found.groupBy("language").agg(*[
        F.array(*[F.sum(F.get(shares(F.col(name)), F.lit(k))) for k in range(n)]).alias(f"{name}_all")
        for name, n in size_of.items()])
    compared = found.join(written(reference, "language-references"), "language")
    characters = distance(shares(F.col("characters")), shares(F.col("characters_all")))
    common = distance(shares(F.col("common")), shares(F.col("common_all")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    compared = compared.withColumns({
        "character_distance": F.when(F.col("word_chars") >= LEAST_CHARACTERS, characters),
        "word_distance": F.when(F.col("n_words") >= LEAST_WORDS, common), "base_failed": failed})
    far = (F.coalesce("character_distance", F.lit(0.0)) > FURTHEST_CHARACTERS) | \
        (F.coalesce("word_distance", F.lit(0.0)) > FURTHEST_WORDS + CHANCE / F.sqrt("n_words"))
    added = ["n_symbols", "n_dup_lines", "n_words", "word_chars", "n_repeat_words", "character_distance", "word_distance", "base_failed"]
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c != text_column and c not in (*added, "kept")]
    return compared.select(*kept, *added, (~F.col("base_failed") & ~far).alias("kept"))
