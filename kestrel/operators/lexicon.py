"""Words looked up in tables: lemmas from a lexicon, and stop words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import CLEAN_PATTERN


def lemmas_in_order(docs: DataFrame, doc: str, tokens: str, lexicon: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``docs`` with its array ``tokens`` replaced by ``lemmas``, in text order, repeats kept.

    A token that is a ``form`` of ``lexicon`` becomes its ``lemma``, which is not looked up again. Then only lemmas of
    two or more letters or digits stay that are no ``word`` of ``stop_words``. Case matters. ``doc`` is a unique
    column; a document without a lemma left keeps an empty list.

    Both lookups are joins by word. Spark broadcasts a word table that is known to be small; a larger one is joined by
    shuffle, where adaptive execution splits very common words.
    """
    others = [c for c in docs.columns if c not in (doc, tokens)]
    words = docs.select(doc, *others, F.posexplode_outer(tokens).alias("_place", "_form"))
    found = words.join(lexicon.select(F.col("form").alias("_form"), F.col("lemma").alias("_lemma")), "_form", "left") \
        .withColumn("_word", F.coalesce("_lemma", "_form"))
    marked = found.join(stop_words.select(F.col("word").alias("_word"), F.lit(True).alias("_stop")), "_word", "left")
    kept = F.col("_stop").isNull() & F.col("_word").rlike(CLEAN_PATTERN)
    return marked.groupBy(doc).agg(
        *[F.first(c).alias(c) for c in others],
        F.array_sort(F.collect_list(F.when(kept, F.struct("_place", "_word")))).alias("_words")) \
        .select(doc, *others, F.col("_words._word").alias("lemmas"))


def lemma_usage(docs: DataFrame, y: str = "y", lemmas: str = "lemmas") -> DataFrame:
    """``lemma, occurrences, ham_messages, spam_messages, idf``: how often each lemma is used, in how many documents
    with ``y`` 0 and 1, and its inverse document frequency ``ln((N + 1) / (documents + 1))``."""
    # Every document gives each of its lemmas once as such, and once for every time that it occurs.
    listed = lambda words, once: F.transform(words, lambda w: F.struct(w.alias("lemma"), F.lit(once).alias("once")))
    words = docs.select(y, F.inline(F.concat(listed(F.col(lemmas), False), listed(F.array_distinct(lemmas), True))))
    uses = words.groupBy("lemma").agg(
        F.count_if(~F.col("once")).alias("occurrences"), F.count_if(F.col("once") & (F.col(y) == 0)).alias("ham_messages"),
        F.count_if(F.col("once") & (F.col(y) == 1)).alias("spam_messages"))
    total = docs.count()
    return uses.withColumn("idf", F.log((F.lit(total) + 1.0) / (F.col("ham_messages") + F.col("spam_messages") + 1)))
