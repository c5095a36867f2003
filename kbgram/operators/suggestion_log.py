"""What users took of the suggestions shown to them, from the log of answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kbgram.functions.text import DIRECTION_MARKS_PATTERN


def plain(word: Column) -> Column:
    """``word`` without direction marks, which users may type but suggestions lack."""
    return F.regexp_replace(word, DIRECTION_MARKS_PATTERN, "")


def shown_place(suggestions: Column, picked: Column) -> Column:
    """The first place of ``picked`` among ``suggestions``, from 1; null when it is not there."""
    place = F.array_position(F.transform(suggestions, plain), plain(picked))
    return F.when(place > 0, place.cast("int"))


def served_accuracy(log: DataFrame, requests: DataFrame) -> DataFrame:
    """Per ``release`` and ``client``: logged ``answers``, those with a pick, and those whose pick was
    the first suggestion or among the first three.

    Rows of either table that share ``request_id`` are copies and count once."""
    clients = requests.select("request_id", "client").dropDuplicates(["request_id"])
    place = shown_place(F.col("suggestions"), F.col("picked"))
    return (log.dropDuplicates(["request_id"]).select("request_id", "release", "picked", place.alias("place"))
            .join(clients, "request_id", "left").groupBy("release", "client")
            .agg(F.count("*").alias("answers"), F.count("picked").alias("picks"),
                 F.count_if(F.col("place") == 1).alias("hits_at_1"), F.count_if(F.col("place") <= 3).alias("hits_at_3")))


def picked_requests(log: DataFrame, requests: DataFrame) -> DataFrame:
    """``requests`` (one row per ``request_id``) that led to a pick, with ``picked`` and its ``old_place``."""
    picks = (log.where("picked is not null").dropDuplicates(["request_id"])
             .select("request_id", "picked", shown_place(F.col("suggestions"), F.col("picked")).alias("old_place")))
    return requests.join(picks, "request_id")


def replayed_places(picked: DataFrame, answers: DataFrame) -> DataFrame:
    """How often a pick moved from ``old_place`` to ``new_place``, its best rank among ``answers``
    (``request_id, suggestion_rank, w3``) to the same request: ``old_place, new_place, picks``."""
    offered = (picked.select("request_id", "picked").join(answers, "request_id")
               .where(plain(F.col("picked")) == plain(F.col("w3")))
               .groupBy("request_id").agg(F.min("suggestion_rank").alias("new_place")))
    return (picked.select("request_id", "old_place").join(offered, "request_id", "left")
            .groupBy("old_place", "new_place").agg(F.count("*").alias("picks")))
