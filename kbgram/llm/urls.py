"""Filtering web addresses by rules and by their wording.

A rule names a host with all its subdomains and the start of a path; the longest that fits
decides.  Where none fits, logistic regression on hashed character n-grams of host and path
decides.  It learns from a small table of labelled addresses; judging is DataFrame
expressions only.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kbgram.llm.components import free_name

BUCKETS = 1 << 12

# Made-up addresses of unwanted sites (gambling, pills, adult, malware, link farms) ...
UNWANTED = """
https://www.casino-bonus.example/play http://free-casino.example/slots https://bets-online.example/free-bets
https://sports-bets.example/odds http://best-bets.example/win https://poker-cash.example/jackpot
http://cheap-pills.example/buy https://pills-online.example/viagra http://pharma-pills.example/cheap
https://adult-cams.example/live http://xxx-videos.example/porn https://hot-porn.example/xxx
http://spam-links.example/farm https://link-farm.example/seo http://content-farm.example/spam
https://free-download-crack.example/keygen http://warez-crack.example/serial https://keygen-free.example/crack
http://win-prize.example/claim-now https://free-prize.example/winner http://easy-money.example/get-rich
https://payday-loans.example/fast-cash http://quick-loans.example/free-money https://replica-watches.example/cheap
http://malware-update.example/flash-player.exe https://phishing-login.example/verify-account
""".split()
# ... and of ordinary ones.
ORDINARY = """
https://www.museum.example/exhibitions/2021 http://blog.garden.example/en/tomatoes.html https://news.city.example/de/2048
https://library.example/catalogue/fr/1203 http://m.weather.example/forecast/ https://docs.software.example/en/install.html
https://university.example/research/papers http://recipes.kitchen.example/es/soup https://history.example/en/17044.html
https://travel.example/fr/guides/ http://www.theatre.example/programme https://science.example/articles/33
https://shop.books.example/en/item/9 http://forum.cycling.example/thread/5120 https://www.health.example/advice/sleep
https://music.example/de/concerts http://www.parliament.example/debates/2019 https://maps.example/es/routes
https://blog.thinker.example/en/other http://weather.north.example/the-station https://www.translation.example/en/notes
https://photos.nature.example/birds http://school.example/timetable https://jobs.example/en/teacher
https://www.bank.example/contact http://static.archive.example/texts/44
""".split()


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.regexp_extract(F.coalesce(url, F.lit("")), pattern, k) for k in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _grams(text: Column, kind: str) -> Column:
    padded = F.concat(F.lit("^"), text, F.lit("$"))
    return F.flatten(F.array(*[
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(padded) - n + 1, F.lit(1))),
                    lambda i: F.pmod(F.xxhash64(F.lit(kind), F.substring(padded, i, n)), F.lit(BUCKETS)).cast("int"))
        for n in (3, 4)]))


def _features(host: Column, path: Column) -> Column:
    return F.array_distinct(F.concat(_grams(host, "host"), _grams(path, "path")))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The addresses the wording is learnt from: ``url`` and ``label`` (1.0: unwanted)."""
    rows = [(url, 1.0) for url in UNWANTED] + [(url, 0.0) for url in ORDINARY]
    return spark.createDataFrame(rows, "url string, label double")


def fit_wording(labelled: DataFrame) -> tuple[float, list[float]]:
    """Intercept and one weight per bucket, from a small table of ``url`` and ``label``."""
    rows = labelled.select("label", _features(*host_and_path(F.col("url"))).alias("buckets")).collect()
    data = [(r.label, Vectors.sparse(BUCKETS, sorted(r.buckets), [1.0] * len(r.buckets))) for r in rows]
    model = LogisticRegression(regParam=0.01, standardization=False).fit(
        labelled.sparkSession.createDataFrame(data, ["label", "features"]))
    return float(model.intercept), model.coefficients.toArray().tolist()


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], labelled: DataFrame | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``unwanted`` (0 to 1, by wording)
    for ``url``; columns of these names are replaced.

    ``rules`` are pairs of host/path-start and verdict (``block`` or ``allow``), each for its
    host and all subdomains.  Without a fitting rule ``rule`` is null, and addresses more
    likely unwanted than not are blocked; one without a host is allowed."""
    buckets = free_name("_buckets", pages)
    intercept, weights = fit_wording(labelled if labelled is not None else labelled_urls(pages.sparkSession))
    host, path, rule = F.col("host"), F.col("path"), F.col("rule")
    fits = []
    for text, _ in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        name, slash, start = text.partition("/")
        fits.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start), F.lit(text)))
    given = F.coalesce(*[F.when(rule == text, F.lit(verdict)) for text, verdict in rules], F.lit(None).cast("string"))
    total = F.aggregate(buckets, F.lit(intercept), lambda t, k: t + F.get(F.lit(weights), k))
    by_host, by_path = host_and_path(F.col("url"))
    return (pages.withColumns({"host": by_host, "path": by_path})
            .withColumns({"rule": F.coalesce(*fits, F.lit(None).cast("string")), buckets: _features(host, path)})
            .withColumn("unwanted", 1 / (1 + F.exp(-total))).drop(buckets)
            .withColumn("verdict", F.coalesce(given, F.when((host != "") & (F.col("unwanted") > 0.5), "block").otherwise("allow"))))
