"""Spelling variants: words that differ from a more frequent word by one letter.

Permuterm rotations: a word with an end mark is written in all its rotations, "table|" also as
"able|t" and so on. Two words that differ in one letter agree in the rotation that puts this letter
last, up to that letter; a word that lacks the letter is there as a whole. So sorted rotations hold
all neighbours side by side, in ranges that share everything but the last letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginkit.plans.sizing import checked_broadcast, materialize

LETTERS = "A-Za-zÀ-ÿ"
#: Shortest word that takes part, fewest occurrences, and how much more frequent a form must be.
SHORTEST, FEWEST, MORE_FREQUENT = 5, 3, 2
#: Marks the end of a word in its rotations; no word holds it.
MARK = "|"


def words_of(docs: DataFrame, letters: str = LETTERS, shortest: int = SHORTEST) -> DataFrame:
    """doc_id and word, one row for each run of at least `shortest` letters in the whole texts, A-Z lower-cased.

    Null texts have no words.
    """
    found = F.regexp_extract_all("text", F.lit(f"[{letters}]{{{shortest},}}"), F.lit(0))
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(found).alias("word")).select("doc_id", lower.alias("word"))


def rotations(words: DataFrame) -> DataFrame:
    """Every range a word is in: its rotations without their last letter, and its rotations as a whole.

    `last` is the letter left out (empty for whole rotations). `linked` is false for a letter that
    follows an equal one: leaving out either gives the same shorter word, which is met once.
    """
    word, size, k = F.col("word"), F.length("word"), F.col("k")

    def part(start: Column, length: Column) -> Column:
        return F.substring(word, start.cast("int"), length.cast("int"))

    letter = part(k, F.lit(1))
    without = F.struct(
        F.concat(part(k + 1, size), F.lit(MARK), part(F.lit(1), k - 1)).alias("range"),
        letter.alias("last"), ((k == 1) | (letter != part(k - 1, F.lit(1)))).alias("linked"))
    whole = F.struct(F.concat(part(k, size), F.lit(MARK), part(F.lit(1), k - 1)).alias("range"), F.lit("").alias("last"), F.lit(True).alias("linked"))
    places = words.select("word", "n", F.explode(F.sequence(F.lit(1), size + 1)).alias("k"))
    both = F.when(k <= size, F.array(without, whole)).otherwise(F.array(whole))
    return places.select("n", F.inline(both))


def neighbours(words: DataFrame) -> DataFrame:
    """For each word of each range that holds several: how many neighbours it has there and the most frequent one.

    A range holds one word per letter and at most one whole rotation, so its size is bounded by the
    alphabet. All its words are neighbours, but for the whole one and letters that are not linked.
    """
    member = F.struct((-F.col("n")).alias("rank"), F.concat(F.substring_index("range", MARK, -1), "last", F.substring_index("range", MARK, 1)).alias("word"), "last", "linked")
    groups = rotations(words).groupBy("range").agg(F.sort_array(F.collect_list(member)).alias("members")).where("size(members) > 1")
    near = "filter(members, x -> x.word != one.word and ((x.last != '' and one.last != '') or (x.linked and one.linked)))"
    each = groups.select("members", F.explode("members").alias("one")).withColumn("near", F.expr(near)).where("size(near) > 0")
    return each.select("one.word", F.size("near").cast("long").alias("n_near"), F.struct(F.col("near")[0]["rank"].alias("rank"), F.col("near")[0]["word"].alias("word")).alias("best"))


def roots(forms: DataFrame) -> DataFrame:
    """Follow forms to the last: word, root. `forms` links words (word, form) without a circle.

    Each round doubles the distance covered. A form is at least twice as frequent as its word, so
    six rounds cover any chain.
    """
    now = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = checked_broadcast(now.select(F.col("word").alias("root"), F.col("root").alias("next")).join(now.select("root").distinct(), "root", "left_semi"))
        if onward.isEmpty():
            return now
        now = materialize(now.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def group_variants(words: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST, more_frequent: int = MORE_FREQUENT) -> DataFrame:
    """Words with the more frequent word that each is probably a variant of.

    `words` has one row per occurrence in the column `word`; other columns are ignored. Words take
    part with at least `shortest` letters and `fewest` occurrences; null and empty words never do.
    Two words are near if one letter inserted, deleted or replaced turns one into the other.

    Returns word, form (its most frequent near word, of equally frequent ones the first in
    code-point order, if it is at least `more_frequent` times as frequent as the word; else null),
    root (the last word when forms are followed; the word itself if it has no form), n
    (occurrences), n_near (near words) and form_n (occurrences of the form). No words give no rows.
    Words must not hold the mark "|"; those that do are left out.
    """
    counts = words.where((F.length("word") >= shortest) & ~F.contains("word", F.lit(MARK))).groupBy("word").agg(F.count("*").alias("n"))
    counts = materialize(counts.where(F.col("n") >= fewest))
    alone = counts.selectExpr("word", "n", "0L as n_near", "cast(null as struct<rank: bigint, word: string>) as best")
    near = neighbours(counts).select("word", F.lit(None).cast("long").alias("n"), "n_near", "best")
    found = alone.unionByName(near).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    frequent = -F.col("best.rank") >= more_frequent * F.col("n")
    found = materialize(found.select("word", "n", "n_near", F.when(frequent, F.col("best.word")).alias("form"), F.when(frequent, -F.col("best.rank")).alias("form_n")))
    ends = roots(found.where("form is not null").select("word", "form"))
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
