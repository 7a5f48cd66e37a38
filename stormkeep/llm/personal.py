"""Personal data, found by form and by context.

Mail addresses, IP addresses, payment cards and phone numbers have a form of
their own. Other identifiers, such as phone numbers without a country code or
customer numbers, look like any number; what gives them away is the word before
them. These words are learnt from the data. The identifiers found by form are
seeds. A word becomes a pattern as far as seeds follow it, out of all its
occurrences; strings that look like an identifier and follow good patterns
become likely identifiers, and lend their weight to other words before them.
After a few rounds over this graph of patterns and instances, strings after the
best patterns are reported too.

Only built-in functions are used. Texts are read in two narrow passes; what is
shuffled is the identifiers found and the counts of words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormkeep import context
from stormkeep.llm.frames import row_key

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers keep the search linear on long runs. A mail address starts
# where its run of characters does, or where the last one ended. Runs of under 13
# digits are no cards and are passed over.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    # Identifiers without a form of their own: six digits or more, up to three capitals
    # before them, or a mail address with its signs spelled out.
    "": r"(?<![\p{L}0-9.@+-])(?:[A-Z]{1,3}[ -]?)?+[(]?[0-9](?:[ ().-]{0,2}[0-9]){5,}+(?![\p{L}0-9@])"
        r"|(?<![\p{L}0-9._-])[A-Za-z0-9._-]++ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]++)++",
}
ROUNDS = 3  # times that patterns and instances score each other
MIN_SEEDS = 3  # different identifiers that must support a pattern
MIN_SCORE = 0.5  # share of a word's occurrences that an identifier must follow


def _matches(text: Column, kind: str) -> Column:
    """All matches of one form: what lies before each (its length and last word), and the match."""
    form = FORMS[kind]
    found = F.regexp_extract_all(text, F.lit(f"({form})"), F.lit(1))
    word = r"(\p{L}++)[^\p{L}]*+$"

    def match(gap: Column, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.length(gap).alias("gap"), value.alias("value"),
                        F.lower(F.regexp_extract(F.right(gap, F.lit(40)), word, 1)).alias("word"))

    # There is one gap more than there are matches: the end of the text.
    pairs = F.zip_with(F.split(text, form, -1), found, match)
    return F.when(F.size(found) > 0, F.slice(pairs, 1, F.greatest(F.size(found), F.lit(1))))


def _is_card(value: Column) -> Column:
    """13 to 19 digits with a valid check digit (Luhn)."""
    digits = F.reverse(F.regexp_replace(value, "[^0-9]", ""))

    def weighed(digit: Column, place: Column) -> Column:
        twice = digit.cast("int") * (place % 2 + 1)
        return F.when(twice > 9, twice - 9).otherwise(twice)

    total = F.aggregate(F.transform(F.split(F.substring(digits, 1, 19), ""), weighed), F.lit(0), lambda a, b: a + b)
    return F.length(digits).between(13, 19) & (total % 10 == 0)


def _is_valid(kind: Column, value: Column) -> Column:
    byte = r"0*+(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])?"
    n_digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    return (F.when(kind == "ip", value.rlike(rf"\A{byte}(?:\.{byte}){{3}}\z"))
            .when(kind == "card", _is_card(value)).when(kind == "phone", n_digits.between(9, 15)).otherwise(True))


def mentions(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``key``, ``kind``, ``start``, ``end``, ``value`` and the ``word`` before, for every string
    of a known form and, with an empty kind, every string that may be an identifier.

    ``key`` is the document's ``frames.row_key``. Positions count code points from
    0, the end exclusive.
    """
    text = F.col(text_column)
    arrays = [F.coalesce(_matches(text, kind), F.array()) for kind in FORMS]
    rows = documents.where(text.rlike("[0-9@]|[(\\[]at[)\\]]")).select(
        row_key(F.col(id_column), text).alias("key"), F.posexplode(F.concat(*arrays)).alias("at", "found"))
    rows = rows.select("key", "at", "found.*").distinct()  # rows that repeat are one document
    passed = Window.partitionBy("key", "kind").orderBy("at")
    size = F.length("value")
    rows = rows.withColumn("end", F.sum(F.col("gap") + size).over(passed)).withColumn("start", F.col("end") - size)
    return rows.where(_is_valid(F.col("kind"), F.col("value"))).select("key", "kind", "start", "end", "value", "word")


def patterns(found: DataFrame, documents: DataFrame, text_column: str = "text", rounds: int = ROUNDS,
             min_seeds: int = MIN_SEEDS, min_score: float = MIN_SCORE) -> DataFrame:
    """``word`` and ``kind`` of the words after which identifiers are to be expected.

    ``found`` is the result of ``mentions``. The score of a word for a kind is the
    summed weight of the different identifiers after it, as a share of all its
    occurrences in ``documents``. Identifiers found by form weigh 1; others weigh as
    much as the best word before them in the round before.
    """
    edges = found.where("word <> ''").groupBy("word", "kind", "value").agg(F.count("*").alias("times"))
    words = (documents.select(F.explode(F.split(F.lower(F.col(text_column)), r"\s++")).alias("token"))
             .groupBy("token").count()
             .select(F.explode(F.array_distinct(F.split("token", r"[^\p{L}]++"))).alias("word"), "count")
             .join(edges.select("word").distinct(), "word", "left_semi")
             .groupBy("word").agg(F.sum("count").alias("total")))
    edges = context.cut_lineage(edges.join(words, "word"))
    seeds = edges.where("kind <> ''").select("word", "kind", "value", "times", "total", F.lit(1.0).alias("weight"))
    others = edges.where("kind = ''").drop("kind")
    weighed = seeds
    for turn in range(rounds):
        scores = (weighed.groupBy("word", "kind")
                  .agg((F.sum(F.col("times") * F.col("weight")) / F.max("total")).alias("score"), F.count("*").alias("n"))
                  .where(F.col("n") >= min_seeds).select("word", "kind", F.least("score", F.lit(1.0)).alias("score")))
        scores = context.cut_lineage(scores)
        if turn < rounds - 1:
            likely = others.join(scores, "word").groupBy("value", "kind").agg(F.max("score").alias("weight"))
            weighed = seeds.unionByName(others.join(likely, "value").select(seeds.columns))
    best = Window.partitionBy("word").orderBy(F.desc("score"), "kind")
    return (scores.where(F.col("score") >= min_score).withColumn("place", F.row_number().over(best))
            .where("place = 1").select("word", "kind"))


def personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``spans``: ``kind``, ``start``, ``end`` and whether ``by_form``, for every document.

    Spans are sorted by kind (in the order of ``KINDS``) and start. Strings found by
    form are all reported; a string found by context only where it overlaps none of
    them. Null and empty texts have no spans. One row for each row of ``documents``.
    """
    found = context.cut_lineage(mentions(documents, id_column, text_column))
    by_form = found.where("kind <> ''").select("key", "kind", "start", "end", F.lit(True).alias("by_form"))
    learnt = patterns(found, documents, text_column)
    by_context = found.where("kind = ''").drop("kind").join(learnt, "word")
    taken = by_form.select("key", F.col("start").alias("_start"), F.col("end").alias("_end"))
    free = by_context.join(taken, (by_context.key == taken.key) & (F.col("start") < F.col("_end")) & (F.col("_start") < F.col("end")), "left_anti")
    spans = by_form.union(free.select("key", "kind", "start", "end", F.lit(False)))
    order = reduce(lambda when, i: when.when(F.col("kind") == KINDS[i], i), range(1, len(KINDS)), F.when(F.col("kind") == KINDS[0], 0))
    listed = spans.groupBy("key").agg(F.sort_array(F.collect_list(F.struct(
        order.alias("place"), "start", "end", "kind", "by_form"))).alias("spans"))
    rows = documents.select(F.col(id_column).alias("doc_id"), row_key(F.col(id_column), F.col(text_column)).alias("key"))
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,by_form:boolean>>")
    spans = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["by_form"].alias("by_form")))
    return rows.join(listed, "key", "left").select("doc_id", F.coalesce(spans, none).alias("spans"))
