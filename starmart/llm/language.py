"""The language of web pages, from all evidence that a page gives.

Bayes' rule joins how likely the visible text is in each language, the
language that the markup declares, and a prior for the page's host.  A host's
prior leans on that of its address suffix, and a suffix's on all pages, the
more so the fewer pages it has.  A page's own text has no part in its prior.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import byte_grams, record_batch, slices
from starmart.sources.tables import stored

GRAM_BYTES = 4
BUCKET_BITS = 16
#: Labelled texts that the likelihoods are fitted on, at most.
MAX_LABELLED = 20_000
#: How often a declared language is the page's own.
DECLARED_RIGHT = 0.9
#: Pages' worth of weight that a wider prior has in a narrower one.
PRIOR_PAGES = 10.0

_HIDDEN = r"(?is)<script.*?</script>|<style.*?</style>|<!--.*?-->|<[^>]*>"
_COUNTS = pa.schema([("lang", pa.string()), ("bucket", pa.int32()), ("n", pa.int64())])


def _count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column(1)
        for lang in pc.unique(langs).to_pylist():
            total = counts.setdefault(lang, np.zeros(1 << BUCKET_BITS, np.int64))
            for part in slices(batch.column(0).filter(pc.equal(langs, lang))):
                total += np.bincount(byte_grams(part, GRAM_BYTES, BUCKET_BITS)[0], minlength=len(total))
    for lang, total in counts.items():
        bucket = np.flatnonzero(total)
        yield record_batch({"lang": [lang] * len(bucket), "bucket": bucket, "n": total[bucket]}, _COUNTS)


def text_models(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Log probabilities of hashed byte n-grams for each language, from rows with ``doc_id``, ``text`` and ``lang``."""
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    chosen = known.select(F.xxhash64("doc_id").alias("_hash")).distinct().orderBy("_hash").limit(MAX_LABELLED)
    counts = (
        known.join(F.broadcast(chosen), F.xxhash64("doc_id") == F.col("_hash"), "left_semi")
        .select("text", "lang")
        .mapInArrow(_count_grams, "lang string, bucket int, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    models = {}
    for lang, rows in counts.groupby("lang"):
        n = np.bincount(rows["bucket"], rows["n"], 1 << BUCKET_BITS) + 0.5
        models[lang] = np.log(n / n.sum()).astype(np.float32)
    return models


def _likelihoods(models: dict[str, np.ndarray], html: str) -> Column:
    """Log likelihood of each page's visible text under each model; neighbouring n-grams overlap and count once."""

    @F.arrow_udf("array<double>")
    def score(column: pa.Array) -> pa.Array:
        rows: list[np.ndarray] = []
        for part in slices(column):
            grams, starts, stops = byte_grams(pc.replace_substring_regex(part, _HIDDEN, " "), GRAM_BYTES, BUCKET_BITS)
            sums = [np.concatenate(([0.0], np.cumsum(model[grams], dtype=np.float64))) for model in models.values()]
            rows += list(np.stack([(s[stops] - s[starts]) / GRAM_BYTES for s in sums], axis=1))
        return pa.array(rows, pa.list_(pa.float64()))

    return score.asNondeterministic()(F.col(html))


def _best(scores: str, langs: list[str]) -> Column:
    return F.element_at(F.array(*map(F.lit, langs)), F.array_position(scores, F.array_max(scores)).cast("int"))


def page_languages(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """One row per page: page_id, lang, its probability, and what text, markup and address say on their own.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``labelled`` has texts of
    known language.  A page without text, declaration or address is judged by
    the evidence it has; null columns are no evidence.  Texts are read whole,
    and repeated rows give a row each.  Ties go to the language that sorts
    first.  Without labelled texts every language is null; without pages there
    are no rows.
    """
    models = text_models(labelled)
    langs = sorted(models)
    if not langs:
        return pages.selectExpr(
            "page_id",
            "CAST(NULL AS STRING) AS lang",
            "CAST(NULL AS DOUBLE) AS probability",
            *[f"CAST(NULL AS STRING) AS {name}" for name in ("text_lang", "declared_lang", "host")],
        )
    models = {lang: models[lang] for lang in langs}
    declared = F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]+)", 1))
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1))
    seen = stored(
        pages.select(
            "page_id",
            F.coalesce(declared, F.lit("")).alias("declared"),
            F.coalesce(host, F.lit("")).alias("host"),
            _likelihoods(models, "html").alias("scores"),
        ).withColumn("text_lang", F.when(F.array_max("scores") < 0, _best("scores", langs))),
        "pages",
    )

    counts = [F.count_if(F.col("text_lang") == lang).cast("double").alias(f"n{k}") for k, lang in enumerate(langs)]
    names = [f"n{k}" for k in range(len(langs))]
    hosts = stored(seen.groupBy("host").agg(*counts), "hosts").withColumn("suffix", F.regexp_extract("host", r"([^.]*)$", 1))
    suffixes = hosts.groupBy("suffix").agg(*[F.sum(n).alias(f"s{n}") for n in names])
    overall = suffixes.agg(*[F.sum(f"s{n}").alias(n) for n in names]).first()
    total = sum(overall[n] or 0 for n in names)

    votes = hosts.join(suffixes, "suffix").select("host", *names, *[f"s{n}" for n in names])
    voted = F.col("text_lang").isNotNull().cast("double")

    def prior(k: int) -> Column:
        """The prior of one language from the pages of the host, of the suffix and of all, without the page itself."""
        own = F.coalesce((F.col("text_lang") == langs[k]).cast("double"), F.lit(0.0))
        share = ((overall[names[k]] or 0) + 1 - own) / (total + len(langs) - voted)
        for prefix in ("s", ""):
            pages_seen = sum((F.col(prefix + n) for n in names), F.lit(0.0)) - voted
            share = (F.col(prefix + names[k]) - own + PRIOR_PAGES * share) / (pages_seen + PRIOR_PAGES)
        return share

    wrong = (1 - DECLARED_RIGHT) / max(1, len(langs) - 1)
    known = F.col("declared").isin(*langs)
    markup = F.array(
        *[F.when(~known, 1.0).when(F.col("declared") == lang, DECLARED_RIGHT).otherwise(wrong) for lang in langs]
    )
    priors = F.array(*[prior(k) for k in range(len(langs))])
    fused = seen.join(stored(votes, "votes"), "host").withColumn(
        "fused", F.zip_with("scores", F.zip_with(priors, markup, lambda p, m: F.log(p * m)), lambda s, e: s + e)
    )
    weight = F.aggregate("fused", F.lit(0.0), lambda total, s: total + F.exp(s - F.array_max("fused")))
    return fused.select(
        "page_id",
        _best("fused", langs).alias("lang"),
        (1 / weight).alias("probability"),
        "text_lang",
        F.nullif("declared", F.lit("")).alias("declared_lang"),
        F.nullif("host", F.lit("")).alias("host"),
    )
