"""Tier-2 scores: lexicon text scores, supplied image scores, violations.

Text scores are sums of ``contains`` tests over the lower-cased text, capped
at 1 - plain column arithmetic inside codegen. Image scores come from a table
the caller supplies, joined by the URL that would be analysed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modspark import policy
from modspark.functions.text import count_terms, text_or_empty

SCORE_COLUMNS = ("toxicity", "spam_probability", "hate_speech", "harassment",
                 "violence", "adult_content", "sentiment", "confidence")


def _capped(hits: Column, weight: float) -> Column:
    return F.least(F.lit(1.0), hits.cast("double") * F.lit(weight))


def score_text(df: DataFrame, text_col: str = "text_content") -> DataFrame:
    """Add the eight text scores. Empty or null text scores all zeros."""
    text = text_or_empty(text_col)
    lower = F.lower(text)
    empty = text == F.lit("")
    pos = count_terms(lower, policy.POSITIVE_TERMS)
    neg = count_terms(lower, policy.NEGATIVE_TERMS)
    sentiment = F.when(pos + neg == 0, F.lit(0.0)).otherwise(
        (pos - neg).cast("double") / (pos + neg).cast("double"))
    scores = {
        "toxicity": _capped(count_terms(lower, policy.TOXICITY_TERMS), policy.TOXICITY_WEIGHT),
        "spam_probability": _capped(count_terms(lower, policy.SPAM_TERMS), policy.SPAM_WEIGHT),
        "hate_speech": F.lit(0.0),
        "harassment": _capped(count_terms(lower, policy.HARASSMENT_TERMS), policy.HARASSMENT_WEIGHT),
        "violence": _capped(count_terms(lower, policy.VIOLENCE_TERMS), policy.VIOLENCE_WEIGHT),
        "adult_content": F.lit(0.0),
        "sentiment": sentiment,
        "confidence": F.least(F.lit(0.95), F.lit(0.5) + F.length(text).cast("double") / F.lit(1000.0)),
    }
    for name, expr in scores.items():
        df = df.withColumn(name, F.when(empty, F.lit(0.0)).otherwise(expr))
    return df


def analysed_url(image_url: Column, media_urls: Column) -> Column:
    """The URL an image model would look at: ``image_url``, else the first media URL."""
    return F.coalesce(image_url, F.try_element_at(media_urls, F.lit(1)))


def image_scores_by_url(content: DataFrame, results: DataFrame, scans: DataFrame) -> DataFrame:
    """Supplied image scores keyed by the analysed URL of the scanned content.

    One row per URL; where several scans share a URL the one with the largest
    nudity score, then the largest violence score, is kept.
    """
    keyed = (scans.select("moderation_result_id",
                          F.col("explicit_nudity").cast("double").alias("explicit_nudity"),
                          F.col("violence").cast("double").alias("image_violence"),
                          "weapons_detected")
                  .join(results.select(F.col("id").alias("moderation_result_id"), "content_id"),
                        "moderation_result_id")
                  .join(content.select("content_id",
                                       analysed_url(F.col("image_url"), F.col("media_urls")).alias("url")),
                        "content_id")
                  .where(F.col("url").isNotNull()))
    best = F.max_by(F.struct("explicit_nudity", "image_violence", "weapons_detected"),
                    F.struct(F.col("explicit_nudity"), F.col("image_violence")))
    return keyed.groupBy("url").agg(best.alias("s")).select("url", "s.*")


def attach_image_scores(df: DataFrame, by_url: DataFrame) -> DataFrame:
    """Left-join image scores on the row's analysed URL (nulls when none)."""
    with_url = df.withColumn("analysed_url", analysed_url(F.col("image_url"), F.col("media_urls")))
    return with_url.join(by_url.withColumnRenamed("url", "analysed_url"), "analysed_url", "left")


def detect_violations(df: DataFrame, with_image: bool = True) -> DataFrame:
    """Model violations (distinct, sorted), their maximum severity, review flag.

    Score columns are read as doubles; a null score never fires.
    """
    rules = [(F.col(c).cast("double") >= F.lit(t), v, s) for c, t, v, s in policy.SCORE_RULES]
    if with_image:
        rules += [(F.col(c).cast("double") >= F.lit(t), v, s) for c, t, v, s in policy.IMAGE_RULES]
        rules.append((F.col("weapons_detected"), policy.WEAPONS_RULE[0], policy.WEAPONS_RULE[1]))
    fired = [F.coalesce(cond, F.lit(False)) for cond, _, _ in rules]
    v = F.array_sort(F.array_distinct(F.array_compact(F.array(
        *[F.when(f, F.lit(r[1])) for f, r in zip(fired, rules)]))))
    sev = F.greatest(F.lit(0), *[F.when(f, F.lit(r[2])).otherwise(0) for f, r in zip(fired, rules)])
    review = F.coalesce(F.col("confidence").cast("double") < F.lit(policy.REVIEW_CONFIDENCE), F.lit(False))
    for c, t in policy.BORDERLINE_SCORES:
        near = F.abs(F.col(c).cast("double") - F.lit(t)) < F.lit(policy.BORDERLINE_MARGIN)
        review = review | F.coalesce(near, F.lit(False))
    return (df.withColumn("model_violations", v)
              .withColumn("model_severity", sev)
              .withColumn("needs_review", review))


def score_struct() -> Column:
    return F.struct(*[F.col(c).cast("double").alias(c) for c in SCORE_COLUMNS])
