"""Tier-1 rule triage of content.

Every rule is a column expression over the post text, so the whole triage is
one projection in a single whole-stage-codegen span. Only duplicate detection
needs other rows: it groups by text hash (map-side combined, so a spam flood
sharing one text is reduced before the shuffle) and joins the first post of
each hash back, which AQE splits when one hash dominates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modspark import policy
from modspark.functions.text import NOT_WS, matches_hinted, text_or_empty

# A lookahead, so that a link inside another link's query is seen as well.
URL_HOST_PATTERN = f"(?=https?://(?:www\\.)?({NOT_WS.replace(']', '/]', 1)}+))"


def link_hosts(text: Column) -> Column:
    """Hosts of every http(s) link: a leading ``www.`` dropped, lower-cased."""
    hosts = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(URL_HOST_PATTERN), 1)
    return F.transform(hosts, lambda h: F.lower(h))


def flag_blocked_domains(df: DataFrame, text_col: str = "text_content",
                         domains=policy.BLOCKED_DOMAINS) -> DataFrame:
    """Add ``hosts`` and ``is_blocked`` (some host equals a blocked domain)."""
    blocked = F.array(*[F.lit(d) for d in domains])
    return (df.withColumn("hosts", link_hosts(F.col(text_col)))
              .withColumn("is_blocked", F.arrays_overlap(F.col("hosts"), blocked)))


# Literals one of which every match of a rule pattern contains (lower-case),
# used to skip the regex on rows that cannot match; see matches_hinted.
CRITICAL_HINTS = (("kill", "bomb"), ("child", "cp"))
SPAM_HINTS = (("buy",), ("click",), ("free",), ("limited",), ("act",), ("earn",),
              ("crypto", "bitcoin"), ("bit.ly/",), ("dm",))
# Patterns without (?i) are matched case-sensitively, hints included.
CASE_SENSITIVE = tuple(not p.startswith("(?i)") for p in policy.SPAM_PATTERNS)


def critical_flags(text: Column) -> list[Column]:
    return [matches_hinted(text, p, h) for p, h in zip(policy.CRITICAL_PATTERNS, CRITICAL_HINTS)]


def spam_flags(text: Column) -> list[Column]:
    return [matches_hinted(text, p, h, cs)
            for p, h, cs in zip(policy.SPAM_PATTERNS, SPAM_HINTS, CASE_SENSITIVE)]


def profanity_pattern(words=policy.PROFANITY_WORDS) -> str:
    return r"(?i)\b(?:" + "|".join(words) + r")\b"


def profanity_flag(text: Column, words=policy.PROFANITY_WORDS) -> Column:
    return matches_hinted(text, profanity_pattern(words), words)


def flag_critical_and_profanity(df: DataFrame, text_col: str = "text_content") -> DataFrame:
    text = text_or_empty(text_col)
    crit = critical_flags(text)
    count = crit[0].cast("int")
    for c in crit[1:]:
        count = count + c.cast("int")
    return (df.withColumn("critical_count", count)
              .withColumn("is_critical", F.col("critical_count") > 0)
              .withColumn("has_profanity", profanity_flag(text)))


def flag_duplicates(df: DataFrame, text_col: str = "text_content",
                    order_cols=("received_at", "content_id"),
                    id_col: str = "content_id", prior: DataFrame | None = None) -> DataFrame:
    """Mark every row whose exact text appeared earlier, across all users.

    ``text_md5`` is the MD5 of the unchanged text (null as empty). The first row
    of each hash in ``order_cols`` order is the original; all later ones are
    duplicates and point to it through ``first_content_id``.
    """
    hashed = df.withColumn("text_md5", F.md5(text_or_empty(text_col)))
    order = F.struct(*[F.col(c) for c in order_cols])
    firsts = (hashed.groupBy("text_md5")
                    .agg(F.min(F.struct(order.alias("o"), F.col(id_col).alias("id"))).alias("_f"))
                    .select("text_md5", F.col("_f.id").alias("first_content_id")))
    out = (hashed.join(firsts, "text_md5", "left")
                 .withColumn("is_duplicate", F.col("first_content_id") != F.col(id_col)))
    if prior is not None:
        # Hashes seen by earlier batches of a stream make every row a duplicate.
        seen = prior.select("text_md5").distinct().withColumn("_seen", F.lit(True))
        out = (out.join(seen, "text_md5", "left")
                  .withColumn("is_duplicate", F.col("is_duplicate") | F.coalesce("_seen", F.lit(False)))
                  .drop("_seen"))
    return out


def triage(df: DataFrame, text_col: str = "text_content",
           duplicate_col: str = "is_duplicate") -> DataFrame:
    """Tier-1 outcome per row: violations, severity, confidence, block, notes.

    ``df`` must carry ``duplicate_col`` (see :func:`flag_duplicates`). A
    critical match short-circuits: only its ``threat`` entries count and the
    item is blocked. Otherwise blocked domains, spam patterns and phrases,
    profanity and duplicates each add one entry, repeats kept; severity and
    confidence are the maxima over the fired rules.
    """
    text = text_or_empty(text_col)
    lower = F.lower(text)
    hosts = link_hosts(F.col(text_col))
    # Each rule is evaluated once into a field of one struct column;
    # everything below reads the fields, so no regex is repeated in the
    # generated code. One struct (not one column per rule) keeps the
    # optimizer's constraint propagation small.
    crit_names = [f"_crit{i}" for i in range(len(policy.CRITICAL_PATTERNS))]
    regex_names = [f"_spam{i}" for i in range(len(policy.SPAM_PATTERNS))]
    phrase_names = [f"_phrase{i}" for i in range(len(policy.SPAM_PHRASES))]
    flags = {
        **{n: c for n, c in zip(crit_names, critical_flags(text))},
        **{n: c for n, c in zip(regex_names, spam_flags(text))},
        **{n: lower.contains(p) for n, p in zip(phrase_names, policy.SPAM_PHRASES)},
        "_blocked": F.arrays_overlap(hosts, F.array(*[F.lit(d) for d in policy.BLOCKED_DOMAINS])),
        "_profane": profanity_flag(text),
        "_dup": F.coalesce(F.col(duplicate_col), F.lit(False)),
    }
    def flag(name: str) -> Column:
        return F.col("_rules").getField(name)

    crit = [flag(n) for n in crit_names]
    spam_regex = [flag(n) for n in regex_names]
    spam_phrase = [flag(n) for n in phrase_names]
    blocked, profane, dup = flag("_blocked"), flag("_profane"), flag("_dup")
    spam_hit = spam_regex[0]
    for c in spam_regex[1:] + spam_phrase:
        spam_hit = spam_hit | c

    is_critical = crit[0]
    for c in crit[1:]:
        is_critical = is_critical | c
    crit_v = F.array_compact(F.array(*[F.when(c, F.lit(policy.CRITICAL_RULE[0])) for c in crit]))
    crit_notes = F.array_compact(F.array(*[F.when(c, F.lit(p)) for c, p in
                                            zip(crit, policy.CRITICAL_PATTERNS)]))

    rules = [
        (blocked, policy.BLOCKED_DOMAIN_RULE),
        (spam_hit, policy.SPAM_RULE),
        (profane, policy.PROFANITY_RULE),
        (dup, policy.DUPLICATE_RULE),
    ]
    v = F.array_compact(F.array(*[F.when(c, F.lit(r[0])) for c, r in rules]))
    sev = F.greatest(F.lit(0), *[F.when(c, F.lit(r[1])).otherwise(0) for c, r in rules])
    conf = F.greatest(F.lit(0.0), *[F.when(c, F.lit(r[2])).otherwise(0.0) for c, r in rules])
    notes = F.array_compact(F.array(
        F.when(blocked, F.lit("blocked_domain")),
        *[F.when(c, F.lit("regex:" + p[:30])) for c, p in zip(spam_regex, policy.SPAM_PATTERNS)],
        *[F.when(c, F.lit("phrase:" + p[:30])) for c, p in zip(spam_phrase, policy.SPAM_PHRASES)],
        F.when(profane, F.lit("profanity:" + profanity_pattern()[:20])),
        F.when(dup, F.lit("duplicate_content")),
    ))

    out = (df.withColumn("_rules", F.struct(*[c.alias(n) for n, c in flags.items()]))
             .withColumn("_crit", is_critical)
             .withColumn("triage_violations", F.when(F.col("_crit"), crit_v).otherwise(v))
             .withColumn("triage_severity",
                         F.when(F.col("_crit"), F.lit(policy.CRITICAL_RULE[1])).otherwise(sev))
             .withColumn("triage_confidence",
                         F.when(F.col("_crit"), F.lit(policy.CRITICAL_RULE[2])).otherwise(conf))
             .withColumn("matched_patterns", F.when(F.col("_crit"), crit_notes).otherwise(notes)))
    block = (F.col("_crit") | (F.col("triage_severity") >= 3)
             | ((F.col("triage_severity") >= 2) & (F.col("triage_confidence") >= 0.9)))
    return out.withColumn("should_block", block).drop("_crit", "_rules")


def triage_results(df: DataFrame) -> DataFrame:
    """Tier-1 moderation result: rejected when blocked, else pending."""
    return (df.withColumn("decision", F.when(F.col("should_block"), "rejected").otherwise("pending"))
              .withColumn("decision_source", F.lit("tier1_triage"))
              .withColumn("tier_processed", F.lit("tier1_fast"))
              .withColumn("combined_risk_score", F.col("triage_confidence"))
              .withColumn("notes", F.concat(F.lit("Matched patterns: "),
                                            F.array_join("matched_patterns", ", "))))
