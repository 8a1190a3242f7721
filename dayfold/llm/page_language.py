"""Language of web pages by fusing the evidence of text, markup, address and host.

Character trigrams give the likelihood of the text. The language that the
markup declares, the suffix of the address and the host each add their own
evidence. What a suffix or a host says is learnt from the pages themselves:
first estimates of the other pages are summed per group, and a host with few
pages leans on its domain, which leans on its suffix and that on all pages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfold.session import checkpoint_dir

BUCKETS = 1 << 15
# Documents that the trigram counts are fitted on; more are thinned out evenly.
MOST_TEXTS = 20_000
# Trigrams overlap and repeat, so each counts as this share of an independent one.
TRIGRAM_WEIGHT = 0.1
# Share of pages whose markup declares the wrong language.
WRONG_MARKUP = 0.1
# Pages that a group's parent counts for in its shares.
PARENT_PAGES = 5.0

_HIDDEN = regex.compile(r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")


def _trigrams(text: str) -> np.ndarray:
    data = np.frombuffer(text.lower().encode(), np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.empty(0, np.int64)
    return (((data[:-2] << 16) + (data[1:-1] << 8) + data[2:]) * np.uint32(2654435761) >> np.uint32(17)).astype(np.int64)


def fit_trigrams(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of ``texts`` (``text``, ``lang``) and each one's log share of every trigram bucket."""
    texts = texts.where("text IS NOT NULL AND lang IS NOT NULL")
    share = min(1.0, MOST_TEXTS / max(texts.count(), 1))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
                total[lang] = total.get(lang, 0) + np.bincount(_trigrams(text), minlength=BUCKETS)
        for lang, counts in total.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(counts[used])],
                                             names=["lang", "bucket", "n"])

    rows = (texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)).select("text", "lang")
            .mapInArrow(counted, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n")).collect())
    languages = sorted({r[0] for r in rows})
    counts = np.full((len(languages), BUCKETS), 0.5)
    for lang, bucket, n in rows:
        counts[languages.index(lang), bucket] += n
    return languages, np.log(counts / counts.sum(1, keepdims=True))


def _shares(pages: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Summed first estimates of each group."""
    return pages.groupBy(*keys).agg(F.array(*[F.sum(F.col("first")[i]) for i in range(size)]).alias("_sum"))


def _leaning(sums: str, parent: Column) -> Column:
    """Shares of the other pages of a group, leaning on its parent's; the page's own estimate is taken out."""
    others = F.zip_with(sums, "first", lambda s, own: F.greatest(s - own, F.lit(0.0)))
    total = F.aggregate(others, F.lit(0.0), lambda a, x: a + x) + PARENT_PAGES
    return F.zip_with(others, parent, lambda s, p: (s + PARENT_PAGES * p) / total)


def _softmax(scores: Column) -> Column:
    powers = F.transform(scores, lambda s: F.exp(s - F.array_max(scores)))
    return F.transform(powers, lambda p: p / F.aggregate(powers, F.lit(0.0), lambda a, x: a + x))


def identify_languages(pages: DataFrame, texts: DataFrame) -> DataFrame:
    """Most probable language of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``, ``texts`` has ``text`` and ``lang``
    to learn from. Returns ``page_id``, ``language`` and its ``probability``, one row
    per row of ``pages``. A missing page or address adds no evidence; a page with
    neither gets the most common language, and ties go to the first language by name.
    Pages are read whole, however long. Without texts to learn from, both
    results are null.
    """
    checkpoint_dir(pages.sparkSession)
    languages, shares = fit_trigrams(texts)
    if not languages:
        return pages.select(F.col("page_id").cast("long"), F.lit(None).cast("string").alias("language"),
                            F.lit(None).cast("double").alias("probability"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shares[:, _trigrams(_HIDDEN.sub(" ", html or ""))].sum(1) * TRIGRAM_WEIGHT
                      for html in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch[c] for c in ("page_id", "host", "declared")] + [pa.array(scores, pa.list_(pa.float64()))],
                names=["page_id", "host", "declared", "text"])

    host = F.lower(F.regexp_extract("url", r"^[A-Za-z]+://([^/?#:]+)", 1))
    declared = F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([A-Za-z]+)", 1))
    size = len(languages)
    names = F.array(*map(F.lit, languages))
    markup = F.transform(names, lambda n: F.when(~F.array_contains(names, F.col("declared")), 0.0).when(
        n == F.col("declared"), float(np.log(1 - WRONG_MARKUP))).otherwise(float(np.log(WRONG_MARKUP / max(size - 1, 1)))))
    pages = (pages.select(F.col("page_id").cast("long"), F.coalesce(host, F.lit("")).alias("host"),
                          F.coalesce(declared, F.lit("")).alias("declared"), "html")
             .mapInArrow(read, "page_id long, host string, declared string, text array<double>")
             .withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1))
             .withColumn("suffix", F.regexp_extract("host", r"([^.]+)$", 1))
             .withColumn("own", F.zip_with("text", markup, lambda a, b: a + b))
             .withColumn("first", _softmax(F.col("own"))).drop("text").checkpoint())
    overall = _shares(pages, [], size).first()[0]
    if overall[0] is None:
        return pages.select("page_id", F.lit("").alias("language"), F.lit(0.0).alias("probability"))
    common = F.array(*[(F.lit(x) - F.col("first")[i] + 1) / (sum(overall) - 1 + size) for i, x in enumerate(overall)])
    suffixes = _shares(pages, ["suffix"], size).withColumnRenamed("_sum", "suffix_sum")
    domains = _shares(pages, ["suffix", "domain"], size).withColumnRenamed("_sum", "domain_sum").join(suffixes, "suffix")
    hosts = (_shares(pages, ["suffix", "domain", "host"], size).withColumnRenamed("_sum", "host_sum")
             .join(domains, ["suffix", "domain"]).select("host", "host_sum", "domain_sum", "suffix_sum"))
    scores = F.zip_with("own", "prior", lambda s, p: s + F.log(p))
    final = (pages.join(hosts, "host").withColumn("prior", _leaning("suffix_sum", common))
             .withColumn("prior", _leaning("domain_sum", F.col("prior")))
             .withColumn("prior", _leaning("host_sum", F.col("prior"))).withColumn("final", _softmax(scores)))
    best = F.array_max("final")
    return final.select("page_id", F.element_at(names, F.array_position("final", best).cast("int")).alias("language"),
                        best.alias("probability"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every page of the folder, with its documents as examples."""
    return identify_languages(spark.read.parquet(f"{folder}/pages.parquet"),
                              spark.read.parquet(f"{folder}/documents.parquet").select("text", "lang"))
