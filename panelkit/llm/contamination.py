"""Find benchmark passages in training documents through a positional inverted index.

Every passage is a window of consecutive words of a benchmark item. Its two rarest words, by their counts over all
documents, are looked up in an index of postings (word, document, position). Both lists are shifted by the word's place
in the window and intersected, and what remains is compared with the whole window. So the work follows the rarest
words, and words that stand in most documents are never looked up unless a passage has no others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelkit.llm.text import read_table
from panelkit.session import checkpoint_table

# ASCII characters that are neither digits nor letters separate words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 10
# Words looked up in one pass over the documents; the words of a pass are broadcast.
TERMS_PER_PASS = 500_000


def words_of(text: str | Column) -> Column:
    """Words of a text with A to Z in lower case; null text has none."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    # lower() would change letters outside ASCII as well
    lower = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))
    return F.array_remove(F.split(lower, SEPARATORS), "")


def store_words(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Written table with one row per document: ``row`` (unique), ``doc_id``, ``n_words`` and ``words``."""
    words = docs.select(F.col(id_col).alias("doc_id"), words_of(text_col).alias("words"))
    return checkpoint_table(words.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.size("words").cast("long").alias("n_words"), "words"),
                            spark, "words")


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct ``item_id`` and ``phrase``: all windows of ``window`` words, or the whole item if it has fewer."""
    words = items.select("item_id", words_of("text").alias("words")).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return words.select("item_id", "words", F.explode(starts).alias("at")).select("item_id", F.slice("words", F.col("at"), window).alias("phrase")).distinct()


def rarest_terms(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """The two rarest words of each phrase and their places; phrases with a word that no document has are left out.

    A phrase of one word has it twice. ``shift`` is the distance from the rarest word to the other one.
    """
    counts = words.select(F.explode("words").alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    ranked = (phrases.select("phrase", F.posexplode("phrase").alias("place", "term")).join(counts, "term").groupBy("phrase")
              .agg(F.sort_array(F.collect_list(F.struct("n", "place", "term"))).alias("terms"))
              .filter(F.size("terms") == F.size("phrase")))
    rarest, other = F.col("terms")[0], F.col("terms")[F.least(F.size("terms"), F.lit(2)) - 1]
    return ranked.select("phrase", rarest["term"].alias("term"), rarest["place"].alias("place"), other["term"].alias("other_term"),
                         (other["place"] - rarest["place"]).alias("shift"))


def store_postings(spark: SparkSession, words: DataFrame, lookups: DataFrame, reach: int) -> DataFrame:
    """Written index of the words that ``lookups`` names: ``term``, ``row`` and ``position`` of every occurrence.

    Occurrences of a phrase's rarest word also keep the words around it, up to ``reach`` on each side, in ``around``;
    ``lead`` is the number of those before it.
    """
    terms = checkpoint_table(lookups.select("term", F.lit(True).alias("rarest")).union(lookups.select("other_term", F.lit(False)))
                             .groupBy("term").agg(F.max("rarest").alias("rarest")), spark, "terms")
    passes = -(-terms.count() // TERMS_PER_PASS) or 1
    lead = F.least("position", F.lit(reach))
    postings = None
    for i in range(passes):
        wanted = F.broadcast(terms.filter(F.pmod(F.xxhash64("term"), F.lit(passes)) == i))
        found = (words.select("row", "words", F.posexplode("words").alias("position", "term")).join(wanted, "term")
                 .select("term", "row", "position", "rarest", F.when(F.col("rarest"), lead).alias("lead"),
                         F.when(F.col("rarest"), F.slice("words", F.col("position") - lead + 1, lead + reach + 1)).alias("around")))
        postings = found if postings is None else postings.union(found)
    return checkpoint_table(postings, spark, "postings")


def find_phrases(spark: SparkSession, words: DataFrame, phrases: DataFrame, slack: int = 0) -> DataFrame:
    """Occurrences of ``phrases`` (arrays of words, distinct) in the documents of ``words`` (see ``store_words``).

    Returns ``row``, ``start`` (position of the first word), ``phrase`` and ``exact``. With a ``slack`` above 0,
    proximity matches are returned as well: every word of the phrase stands at most ``slack`` words from its place
    there, measured from the phrase's rarest word.
    """
    longest = phrases.agg(F.max(F.size("phrase"))).first()[0] or 1
    lookups = checkpoint_table(rarest_terms(phrases, words), spark, "lookups")
    postings = store_postings(spark, words, lookups, longest - 1 + slack)
    rarest = postings.filter("rarest")
    pair = ["term", "other_term", "shift"]
    there = F.col("position") + F.col("shift")
    both = (rarest.select("term", "row", "position").join(lookups.select(pair).distinct(), "term")
            .select("row", "position", *pair, F.explode(F.sequence(there - slack, there + slack)).alias("other"))
            .join(postings.select("row", F.col("position").alias("other"), F.col("term").alias("other_term")), ["row", "other", "other_term"])
            .select("row", "position", *pair))
    both = both.distinct() if slack else both
    found = both.join(rarest.select("row", "position", "lead", "around"), ["row", "position"]).join(lookups, pair)
    first, size = F.col("lead") - F.col("place"), F.size("phrase")

    def nearby(i: Column) -> Column:
        begin = F.greatest(first + i - slack, F.lit(0))
        return F.array_contains(F.slice("around", begin + 1, F.greatest(first + i + slack + 1 - begin, F.lit(0))), F.get("phrase", i))

    exact = (first >= 0) & (F.slice("around", F.greatest(first, F.lit(0)) + 1, size) == F.col("phrase"))
    found = found.withColumn("exact", exact)
    found = found.filter(F.col("exact") | F.forall(F.sequence(F.lit(0), size - 1), nearby)) if slack else found.filter("exact")
    return found.select("row", (F.col("position") - F.col("place")).alias("start"), "phrase", "exact")


def covered_words(matches: DataFrame) -> DataFrame:
    """Number of words of each ``row`` that lie in at least one of its matches."""
    end = F.col("start") + F.col("size")
    earlier = Window.partitionBy("row").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1)
    spans = matches.select("row", "start", F.size("phrase").alias("size")).distinct()
    fresh = F.greatest(end - F.greatest("start", F.coalesce(F.max(end).over(earlier), F.lit(0))), F.lit(0))
    return spans.select("row", fresh.alias("fresh")).groupBy("row").agg(F.sum("fresh").alias("n_hit"))


def find_contamination(spark: SparkSession, docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: its words, the words inside passages of ``items``, and the ids of those items.

    Null texts have no words, and an empty table of items or documents finds nothing. Each of several rows with the same
    document id is judged by itself. Items that share an id count as one; passages of an item without an id are found,
    but the item is not listed.
    """
    words = store_words(spark, docs)
    windows = checkpoint_table(item_windows(items, window), spark, "windows")
    matches = checkpoint_table(find_phrases(spark, words, windows.select("phrase").distinct()), spark, "matches")
    sources = matches.select("row", "phrase").distinct().join(windows, "phrase").groupBy("row").agg(F.collect_set("item_id").alias("items"))
    return (words.select("row", "doc_id", "n_words").join(covered_words(matches), "row", "left").join(sources, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast(sources.schema["items"].dataType)).alias("items")))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in benchmark passages of ten words, and a digest of the items they come from."""
    found = find_contamination(spark, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    ids = F.array_join(F.sort_array(F.transform("items", lambda item: item.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
