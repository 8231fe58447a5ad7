"""Document fingerprints: bottom-k sketches of word shingles, as plain column expressions.

A sketch is the sorted array of the k smallest distinct shingle hashes of a
text.  Sketches of parts merge into the sketch of the whole, and two sketches
estimate how alike their texts are, how much of one is in the other, and how
many distinct shingles there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ledgerlens.llm.common import read_table

SHINGLE_WORDS = 5
KEPT_HASHES = 128
HASH_BITS = 32


def sketch(text: Column, k: int = KEPT_HASHES, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The ``k`` smallest 32-bit hashes of a text's word shingles.

    Words are runs of anything but white space, in lower case.  A text of
    fewer words than a shingle is one shingle; one without words (or null) has
    an empty sketch.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    hashed = F.transform(words, lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(h) - (shingle_words - 1), F.lit(1)))
        return F.transform(firsts, lambda i: F.shiftrightunsigned(F.xxhash64(F.slice(h, i, shingle_words)), 64 - HASH_BITS))

    # A one-element array binds the word hashes, so that they are computed once.
    all_hashes = F.flatten(F.transform(F.filter(F.array(hashed), lambda h: F.size(h) > 0), shingles))
    return F.slice(F.sort_array(F.array_distinct(all_hashes)), 1, k)


def merged(a: Column, b: Column, k: int = KEPT_HASHES) -> Column:
    """The sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = KEPT_HASHES) -> Column:
    """Estimated share of the shingles of either text that both have; 1 for two empty sketches."""
    both = merged(a, b, k)
    common = F.size(F.filter(F.array_intersect(a, b), lambda h: h <= F.element_at(both, -1)))
    return F.when(F.size(both) == 0, 1.0).otherwise(common / F.size(both))


def distinct_shingles(a: Column, k: int = KEPT_HASHES) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    share = (F.element_at(a, -1) + 1) / float(1 << HASH_BITS)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = KEPT_HASHES) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` has too; 1 for an empty ``a``."""
    common = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """A sketch as a string, eight hex digits a hash."""
    return F.array_join(F.transform(a, lambda h: F.lower(F.lpad(F.hex(h), HASH_BITS // 4, "0"))), "")


def with_next_text(docs: DataFrame, parts: int) -> DataFrame:
    """``doc_id, text, part, next_text``: every document with the text after it in ``doc_id`` order.

    The last document is followed by the first.  Ids are cut into about
    ``parts`` ranges of like size, each put in order by itself; only the few
    texts that begin a range are passed on to the range before.  Repeated ids
    are ordered by text, and null ids come first.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    steps = [i / parts for i in range(1, parts)]
    cuts = sorted(set(docs.agg(F.percentile_approx("doc_id", steps, 100 * parts)).first()[0] or [])) if steps else []
    part = F.size(F.filter(F.lit(cuts).cast("array<long>"), lambda c: c < F.col("doc_id"))) if cuts else F.lit(0)
    ranged = docs.withColumn("part", F.when(F.col("doc_id").isNull(), -1).otherwise(part))
    # Which ranges have rows, and the first id of each: one row per range.
    heads = ranged.groupBy("part").agg(F.min("doc_id").alias("doc_id")).orderBy("part").collect()
    follows = {a.part: b.part for a, b in zip(heads, heads[1:] + heads[:1])}
    first_ids = [h.doc_id for h in heads if h.doc_id is not None]
    starts = F.col("doc_id").isin(first_ids)
    if heads and heads[0].doc_id is None:
        starts = starts | F.col("doc_id").isNull()
    before = F.create_map(*[F.lit(x) for a, b in follows.items() for x in (b, a)]) if follows else F.lit(None)
    head_texts = ranged.where(starts).groupBy("part").agg(F.min("text").alias("head_text"))
    passed = head_texts.select((before[F.col("part")] if follows else F.col("part")).alias("part"), "head_text")
    following = F.lead("text").over(Window.partitionBy("part").orderBy("doc_id", "text"))
    return ranged.withColumn("next_text", following).join(passed, "part").select(
        "doc_id", "text", "part", F.coalesce("next_text", "head_text").alias("next_text"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of the stored documents, and how well they tell an edited text from an unrelated one.

    The edited text keeps a document's first half and replaces the rest with
    the beginning of the next document.
    """
    docs = with_next_text(read_table(spark, tables_dir, "documents"), 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    size = F.char_length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), size - half), F.substring(F.col("next_text"), F.lit(1), half))
    prints = docs.select("doc_id", size.cast("long").alias("n_chars"), edited.alias("edited"), "text", "next_text").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), sketch(F.col("text")).alias("own"),
        sketch(F.col("edited")).alias("changed"), sketch(F.col("next_text")).alias("following"))
    return prints.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("changed")).alias("near_edited"),
        resemblance(F.col("own"), F.col("following")).alias("near_next"))
