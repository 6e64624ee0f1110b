"""Search for strings that differ by at most two single-character edits.

Two strings within that distance become equal after leaving out at most two characters of
each.  So every string is indexed under all its shortened forms, and only strings that share one are
compared, which replaces a comparison of all pairs by an equality join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shortened_forms(text: Column) -> Column:
    """The text itself and what is left of it without any one or two characters, each once."""
    n = F.length(text)
    places = F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    part = lambda start, end: F.substr(text, start, F.greatest(end - start, F.lit(0)))
    one = F.transform(places, lambda i: F.concat(part(F.lit(1), i), part(i + 1, n + 1)))
    two = F.flatten(F.transform(places, lambda i: F.transform(
        F.filter(places, lambda j: j > i), lambda j: F.concat(part(F.lit(1), i), part(i + 1, j), part(j + 1, n + 1)))))
    return F.array_distinct(F.concat(F.array(text), one, two))


def closest_strings(texts: DataFrame, text: str, known: DataFrame, name: str) -> DataFrame:
    """``(text, suggestion, distance)``: for each of ``texts`` the closest of ``known`` within two edits.

    Ties go to the smallest string; texts without one are left out.  Both sides hold different, non-null strings.
    A text's forms grow with the square of its length, so texts that are too long for any known string are not indexed.
    """
    longest = known.agg(F.max(F.length(name))).first()[0] or 0
    wanted = texts.where(F.length(text) <= longest + 2).select(text, F.explode(shortened_forms(F.col(text))).alias("form"))
    index = known.select(F.col(name).alias("suggestion"), F.explode(shortened_forms(F.col(name))).alias("form"))
    distance = F.levenshtein(text, "suggestion")
    return (wanted.join(index, "form").select(text, F.struct(distance.alias("distance"), "suggestion").alias("found"))
            .where("found.distance <= 2").groupBy(text).agg(F.min("found").alias("best"))
            .select(text, "best.suggestion", "best.distance"))
