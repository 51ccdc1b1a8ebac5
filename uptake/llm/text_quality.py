"""Tells prose from junk by how far a text's characters and common words stray from its language.

Every language's reference is the median histogram of its own distinct texts, so that neither copies
nor a large source of junk move it. A text is measured against it by the Jensen-Shannon distance. The
fewer words a text has, the further its common words stray by chance: how far is usual for texts of
its length is taken from the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.session import work_dir
from uptake.sources.sinks import materialize

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: The most common words of English, German, French and Spanish.
COMMON_WORDS = {
    "en": "the and of to in is that was for it on with as are at be this by from a",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par sur au avec il",
    "es": "de la que el en y a los se del las por un para con no una su al lo",
}
_WORDS = sorted({word for words in COMMON_WORDS.values() for word in words.split()})
#: Words that a text needs to be judged.
MIN_WORDS = 50
#: Distances that are ordinary at any length.
CHAR_LIMIT = WORD_LIMIT = 0.16
#: How many standard deviations over the median of its length a text's common words may stray.
DEVIATIONS = 3


#: Texts with more repeated windows than this find them by sorting, the others by looking them up.
_FEW = 32


def _repeated_windows(hashes: Column, repeated: Column) -> Column:
    """Where the windows stand whose hash is in ``repeated``, in order."""
    starts = F.sequence(F.lit(0), F.size(hashes) - 1)
    few = F.filter(starts, lambda i: F.array_contains(repeated, F.get(hashes, i)))
    by_hash = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    # of each hash's windows, all but the first and all but the last together are all of them
    later = F.filter(F.transform(F.arrays_zip(by_hash.alias("a"), F.slice(by_hash, 2, F.size(hashes)).alias("b")),
                                 lambda pair: F.when(pair.a.hash == pair.b.hash, F.array(pair.a["at"], pair.b["at"]))),
                     lambda pair: pair.isNotNull())
    many = F.array_sort(F.array_distinct(F.flatten(later)))
    return F.when(F.size(repeated) == 0, F.lit(None)).when(F.size(repeated) <= _FEW, few).otherwise(many)


def text_statistics(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The counts that the rules use, beside the columns ``keep`` (all, if not given) of ``docs`` as
    one column ``row``. A null text has no words."""
    text = F.coalesce("text", F.lit(""))
    words = docs.select(F.struct(*(keep or docs.columns)).alias("row"), F.coalesce("lang", F.lit("")).alias("lang"),
                        text.alias("text"), F.xxhash64(text).alias("text_hash"), F.array_remove(F.split(text, SPACES), "").alias("words"))
    joined = F.array_join("words", "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    windows = F.transform(F.sequence(F.lit(0), F.size("words") - 3), lambda i: F.xxhash64(
        F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)))
    counted = words.select(
        "row", "lang", "text_hash", F.char_length("text").alias("n_chars"), F.size("words").cast("long").alias("n_words"),
        F.char_length(joined).cast("long").alias("word_chars"), F.regexp_replace(joined, r"\p{Ll}+", "").alias("rest"),
        lines.alias("lines"), F.filter("words", lambda word: word.isin(_WORDS)).alias("common"),
        F.when(F.size("words") > 3, windows).alias("windows"))
    counted = counted.withColumns({"sorted": F.sort_array("windows"),
                                   "rest2": F.regexp_replace("rest", r"\p{Lu}+", "")})
    repeated = F.array_distinct(F.filter("sorted", lambda h, i: h == F.get("sorted", i - 1)))
    symbols = F.char_length(F.regexp_replace("rest2", f"[^{SYMBOLS}]+", "")).cast("long")
    digits = F.char_length("rest2") - F.char_length(F.regexp_replace("rest2", r"\p{N}+", ""))
    counted = counted.withColumns({"n_symbols": symbols, "digits": digits, "repeated": repeated})
    counted = counted.withColumn("repeats", _repeated_windows(F.col("windows"), F.col("repeated")))
    covered = F.aggregate(F.transform("repeats", lambda at, i: F.least(
        F.lit(3), F.coalesce(F.get("repeats", i + 1) - at, F.lit(3)))), F.lit(0), lambda a, b: a + b)
    return counted.select(
        "row", "lang", "text_hash", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.array(F.col("n_chars") - F.col("word_chars"), F.col("word_chars") - F.char_length("rest"),
                F.char_length("rest") - F.char_length("rest2"), F.col("digits"), F.col("n_symbols"),
                F.char_length("rest2") - F.col("digits") - F.col("n_symbols")).alias("chars"),
        F.array(*[F.size("common") - F.size(F.array_remove("common", word)) for word in _WORDS],
                F.greatest(F.col("n_words") - F.size("common"), F.lit(0))).alias("common"))


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, n: a + n)
    # the outer step holds the total, or it would be summed again for every count
    return F.get(F.transform(F.array(total), lambda t: F.transform(
        counts, lambda n: n / F.when(t > 0, t).otherwise(1.0))), F.lit(0))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, from 0 to 1) of two arrays of shares."""
    def half(x, m):
        return F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    parts = F.zip_with(p, q, lambda x, y: half(x, (x + y) / 2) + half(y, (x + y) / 2))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def base_failed() -> Column:
    """Too short, or over half of its words in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def distinct_texts(statistics: DataFrame) -> DataFrame:
    """The shares of each text once per language, without texts that fail the base rules."""
    texts = statistics.where(~base_failed()).select("lang", "text_hash", "n_words", "chars", "common").distinct()
    return texts.select("lang", "n_words", _shares(F.col("chars")).alias("chars"), _shares(F.col("common")).alias("common"))


def median_histograms(texts: DataFrame, shares: str, n: int, name: str) -> DataFrame:
    """Per language the median of each share. Rounding bounds how many values a median has to hold."""
    medians = F.array(*[F.percentile(F.round(F.get(shares, F.lit(i)), 4), 0.5) for i in range(n)])
    return texts.groupBy("lang").agg(medians.alias("medians")).select("lang", _shares(F.col("medians")).alias(name))


def _length_class() -> Column:
    """Doubles of the least length."""
    return F.floor(F.log2(F.col("n_words") / MIN_WORDS))


def usual_strays(texts: DataFrame, references: DataFrame) -> DataFrame:
    """How far common words may stray per length class, times the root of the words, by which chance shrinks.

    The lower half of the distances gives the deviation, as junk lies in the upper one.
    """
    stray = js_distance(F.col("common"), F.col("usual_words")) * F.sqrt("n_words")
    strays = texts.join(references, "lang").select(_length_class().alias("length_class"), F.round(stray, 2).alias("stray"))
    quartiles = strays.groupBy("length_class").agg(F.percentile("stray", 0.25).alias("low"), F.percentile("stray", 0.5).alias("mid"))
    # a quartile of a normal distribution lies 0.6745 deviations from its median
    return quartiles.select("length_class", (F.col("mid") + DEVIATIONS * (F.col("mid") - F.col("low")) / 0.6745).alias("usual_stray"))


def judge_statistics(statistics: DataFrame) -> DataFrame:
    """Adds base_failed, both distances (null for texts too short to be judged) and kept."""
    def written(df: DataFrame, name: str) -> DataFrame:
        # Spark knows the size of a written table: small ones go to every task, so texts needn't be sorted by language
        return materialize(df, work_dir(statistics.sparkSession, name))
    texts = written(distinct_texts(statistics), "distinct-texts")
    chars = written(median_histograms(texts, "chars", 6, "usual_chars"), "usual-characters")
    # common words are learnt from texts whose characters are ordinary
    ordinary = texts.join(chars, "lang").where(js_distance(F.col("chars"), F.col("usual_chars")) <= CHAR_LIMIT).select(texts.columns)
    words = written(median_histograms(ordinary, "common", len(_WORDS) + 1, "usual_words"), "usual-words")
    strays = written(usual_strays(ordinary, words), "usual-strays")

    long_enough = F.col("n_words") >= MIN_WORDS
    joined = statistics.withColumn("length_class", _length_class()).join(chars, "lang", "left").join(
        words, "lang", "left").join(strays, "length_class", "left")
    judged = joined.withColumns({
        "base_failed": base_failed(),
        "char_distance": F.when(long_enough, js_distance(_shares(F.col("chars")), F.col("usual_chars"))),
        "word_distance": F.when(long_enough, js_distance(_shares(F.col("common")), F.col("usual_words")))})
    word_limit = F.greatest(F.lit(WORD_LIMIT), F.col("usual_stray") / F.sqrt("n_words"))
    near = [F.coalesce(F.col("char_distance") <= CHAR_LIMIT, F.lit(True)),
            F.coalesce(F.col("word_distance") <= word_limit, F.lit(True))]
    return judged.withColumn("kept", ~F.col("base_failed") & near[0] & near[1])


def judge_documents(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per document: the columns ``keep`` as ``row``, its counts, both distances and the verdict.

    Texts are read once: their counts are written, summed up by language and length and then judged. Repeated
    rows stay. Documents without a language share a reference; texts too short for a histogram are
    judged by the base rules alone.
    """
    return judge_statistics(materialize(text_statistics(docs, keep), work_dir(docs.sparkSession, "text-statistics")))
