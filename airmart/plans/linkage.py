"""People who travel under several document numbers, found by phone and name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airmart.plans.people import contact_string

LEAST_DIGITS = 7
"""Shorter phone numbers are fragments that many people share."""


def one_letter_less(name: str) -> Column:
    """A name and all it becomes when one letter is left out."""
    at = F.sequence(F.lit(1), F.length(name))
    shorter = F.transform(at, lambda i: F.concat(
        F.col(name).substr(F.lit(1), i - 1), F.col(name).substr(i + 1, F.length(name))))
    return F.array_distinct(F.concat(F.array(name), F.when(F.length(name) > 1, shorter).otherwise(F.array())))


def probable_same_passenger(tickets: DataFrame) -> DataFrame:
    """Pairs ``passenger_a, passenger_b`` of document numbers judged to be one person.

    Both have given a phone number with the same digits, and names that differ in case,
    spaces and at most one letter.  Two such names become equal when each leaves out at most
    one letter, so people meet by phone and shortened name.  A phone that very many people
    give, like that of an agency, is split by their names that way and never compares them all.
    Names and phones of different tickets count alike; tickets without a phone link nobody.
    """
    digits = F.regexp_replace(contact_string("phone"), "[^0-9]", "")
    people = tickets.select("passenger_id", digits.alias("phone"),
                            F.regexp_replace(F.upper("passenger_name"), r"\s+", "").alias("name")).where(
        (F.length("phone") >= LEAST_DIGITS) & (F.length("name") > 0)).distinct()
    shared = people.groupBy("phone").agg(F.min("passenger_id").alias("low"), F.max("passenger_id").alias("high"))
    known = people.join(shared.where("low != high").select("phone"), "phone", "left_semi").select(
        "phone", "passenger_id", "name", F.explode(one_letter_less("name")).alias("short"))
    a, b = (known.select("phone", "short", F.col("passenger_id").alias(f"passenger_{x}"),
                         F.col("name").alias(f"name_{x}")) for x in "ab")
    return (a.join(b, ["phone", "short"]).where("passenger_a < passenger_b")
            .where(F.levenshtein("name_a", "name_b") <= 1).select("passenger_a", "passenger_b").distinct())
