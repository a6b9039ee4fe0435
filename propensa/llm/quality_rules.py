"""Quality rules for documents: repetition counts, and distance from how a language usually looks.

For each language the whole corpus gives two references: the shares of character classes and those of
its most common words. A document is kept if its own shares are near enough, by Jensen-Shannon
distance. Short documents are not judged by shares, which would be noise. The fewer words a language
has, the less its references are trusted: its character classes lean towards the whole corpus's, and a
distance from its common words counts for less. Both change gradually with every further document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.storage import cut_lineage

BLANK = r"[ \t-\r]+"
BLANKS = " \t\n\x0b\f\r"
#: Base rules: words at least, and the percentage of words in repeated three-word windows.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: Common words per language, and words that the search for them tracks.
COMMON, TRACKED = 16, 4096
#: A language's references count as much as their prior once all its documents have so many words or characters.
PRIOR_WORDS, PRIOR_CHARS = 1_000, 50_000
#: From so many words on, a document's shares are judged.
JUDGED_WORDS = 100
#: Greatest distances that are kept, for character classes and for common words.
CLASS_DISTANCE, WORD_DISTANCE = 0.35, 0.6
#: Characters of the counted classes, as they stand in a pattern's brackets; the rest is other letters and blanks.
MARKS = {"upper": "A-Z", "digits": "0-9", "points": r".,;:!?'\"()\-", "symbols": "#*$%&|<>"}
UNMARKED = "[^" + "".join(MARKS.values()) + "]+"


def with_words(docs: DataFrame) -> DataFrame:
    """Adds `words` to `doc_id`, `lang` and `text`. A null text has none."""
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), text.alias("text"), F.btrim(text, F.lit(BLANKS)).alias("trimmed"))
    words = F.when(F.col("trimmed") == "", F.array().cast("array<string>")).otherwise(F.split("trimmed", BLANK))
    return docs.select("doc_id", "lang", "text", words.alias("words"))


def repeated_words(words: DataFrame) -> DataFrame:
    """Adds `n_repeat_words`: words that lie in a three-word window found twice or more in the text.

    Each window becomes one number, its hash above its position, so that sorting brings equal ones together.
    """
    bits = F.ceil(F.log2(F.size("words") + 2)).cast("int")
    hashed = words.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w))).withColumn("bits", bits)
    last = F.size("hashes") - 2
    window = lambda i: F.xxhash64(F.get("hashes", i - 1), F.get("hashes", i), F.get("hashes", i + 1))
    # A shifted hash leaves room for the position; both are read off again below.
    keyed = F.transform(F.sequence(F.lit(1), last), lambda i: F.call_function("shiftleft", window(i), F.col("bits")).bitwiseOR(i.cast("long")))
    sorted_keys = F.when(last >= 2, F.sort_array(keyed)).otherwise(F.array().cast("array<bigint>"))
    keyed_rows = hashed.withColumn("keys", sorted_keys).drop("hashes")
    head = lambda key: F.call_function("shiftright", key, F.col("bits"))
    same = lambda key, i: (head(key) == head(F.get("keys", i + 1))) | (head(key) == head(F.get("keys", i - 1)))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1
    found = F.transform(F.filter("keys", lambda key, i: F.coalesce(same(key, i), F.lit(False))), lambda key: key.bitwiseAND(mask))
    places = keyed_rows.withColumn("places", F.when(F.size("keys") > 1, found).otherwise(F.array().cast("array<bigint>"))).drop("keys", "bits")
    covered = F.array_distinct(F.flatten(F.transform("places", lambda p: F.array(p, p + 1, p + 2))))
    return places.withColumn("n_repeat_words", F.when(F.size("places") == 0, 0).otherwise(F.size(covered)).cast("long")).drop("places")


def counted(words: DataFrame) -> DataFrame:
    """Adds the base counts and `classes`, the number of characters in each class.

    Classes are upper case, digits, punctuation, symbols, blanks, and all else. One pass over the
    text leaves the few characters that the first four are counted in.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    sizes = {"n_words": F.size("words"), "word_chars": F.length(F.array_join("words", "")), "n_chars": F.length("text")}
    found = words.withColumns({**{name: size.cast("long") for name, size in sizes.items()}, "lines": lines, "marks": F.regexp_replace("text", UNMARKED, "")})
    kinds = [F.length(F.regexp_replace("marks", f"[^{kind}]+", "")).cast("long") for kind in MARKS.values()]
    found = found.withColumns({"kinds": F.array(*kinds), "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")})
    blanks = F.col("n_chars") - F.col("word_chars")
    rest = F.col("word_chars") - F.length("marks")
    return found.withColumns({"n_symbols": F.get("kinds", F.lit(3)), "classes": F.concat("kinds", F.array(blanks, rest))}).drop("text", "lines", "marks", "kinds", "n_chars")


def shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.transform(counts, lambda n: n / F.greatest(total, F.lit(1.0)))


def jensen_shannon(left: Column, right: Column) -> Column:
    """Distance of two arrays of shares, from 0 to 1."""
    part = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    terms = F.zip_with(left, right, lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2))


def common_words(words: DataFrame) -> DataFrame:
    """The most common words of each language, over all documents: `lang`, `common`."""
    top = F.expr(f"approx_top_k(word, {COMMON}, {TRACKED})").alias("top")
    top = words.select("lang", F.explode("words").alias("word")).groupBy("lang").agg(top)
    return top.select("lang", F.transform("top", lambda t: t["item"]).alias("common"))


def summed(counts: str, places: int) -> Column:
    return F.array(*(F.coalesce(F.sum(F.get(counts, F.lit(i))), F.lit(0)) for i in range(places)))


def judge(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every document.

    `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (lines with a word that repeat an earlier one)
    and `n_repeat_words`; `base_failed` if there are too few words or too many repeated ones; `kept`
    if neither that nor a distance from the language speaks against it. `class_distance` and
    `word_distance` are null where a document is too short to be judged. `word_distance` is scaled by how
    far its language's words are to be trusted.
    Null and empty texts fail. Repeated rows each give a row.
    """
    words = with_words(docs)
    # Written first, so that Spark knows its size and moves the documents only if there are very many languages.
    common = cut_lineage(common_words(words), "common-words")
    found = counted(repeated_words(words)).join(common, "lang", "left")
    found = found.withColumn("known", F.filter("words", lambda w: F.array_contains("common", w))).drop("words")
    # Naming `known` twice keeps the optimizer from moving its filter into the loop over common words.
    counts = F.transform("common", lambda c: F.size(F.filter("known", lambda w: w == c)).cast("long"))
    found = found.withColumn("common_counts", F.when(F.size("known") > 0, counts).otherwise(F.transform("common", lambda c: F.lit(0).cast("long"))))
    found = cut_lineage(found.drop("known", "common"), "quality-counts")
    usual = found.groupBy("lang").agg(summed("classes", len(MARKS) + 2).alias("all_classes"), summed("common_counts", COMMON).alias("all_words"), F.sum("n_words").alias("n_usual"))
    usual = cut_lineage(usual, "usual-counts")
    corpus = usual.agg(summed("all_classes", len(MARKS) + 2).alias("corpus_classes"))
    classes = F.zip_with("all_classes", shares(F.col("corpus_classes")), lambda n, share: n + PRIOR_CHARS * share)
    trust = F.col("n_usual") / (F.col("n_usual") + PRIOR_WORDS)
    usual = usual.crossJoin(corpus).select("lang", shares(classes).alias("usual_classes"), shares(F.col("all_words")).alias("usual_words"), trust.alias("trust"))
    found = found.join(cut_lineage(usual, "usual-shares"), "lang", "left")
    # Languages of few words have fewer common ones than there are places.
    own_words = F.transform(F.sequence(F.lit(0), F.lit(COMMON - 1)), lambda i: F.coalesce(F.get("common_counts", i), F.lit(0)))
    judged = F.col("n_words") >= JUDGED_WORDS
    some = F.aggregate(own_words, F.lit(0).cast("long"), lambda a, b: a + b) > 0
    word_distance = F.when(some, jensen_shannon(shares(own_words), F.col("usual_words"))).otherwise(1.0)
    found = found.withColumns({"class_distance": F.when(judged, jensen_shannon(shares(F.col("classes")), F.col("usual_classes"))), "word_distance": F.when(judged, F.col("trust") * word_distance)})
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    near = (F.coalesce("class_distance", F.lit(0.0)) <= CLASS_DISTANCE) & (F.coalesce("word_distance", F.lit(0.0)) <= WORD_DISTANCE)
    counts_out = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select("doc_id", *counts_out, failed.alias("base_failed"), (~failed & near).alias("kept"), "class_distance", "word_distance")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality verdicts on all `documents`."""
    return judge(spark.read.parquet(f"{source_dir}/documents.parquet"))
