"""Moderation policy: rule lists, lexicons, thresholds and service levels.

The values are the rules the moderation service applies; operators take them
from here so a team can tune one place. Lists are kept in their natural order.
"""

from __future__ import annotations

# Content types a content event may carry.
CONTENT_TYPES = ("forum_post", "image", "profile", "live_chat", "video", "audio")

# Moderation decision / content status values.
DECISIONS = ("pending", "in_review", "approved", "rejected", "escalated", "quarantined")

# Account risk levels, from most to least trusted.
RISK_LEVELS = ("trusted", "normal", "watch", "restricted", "banned")

# Review priority names for priorities 1-5.
PRIORITY_NAMES = {1: "low", 2: "medium", 3: "high", 4: "urgent", 5: "critical"}

# Minutes a review task may wait before its SLA deadline, by priority 1-5.
SLA_MINUTES = {1: 1440, 2: 240, 3: 60, 4: 15, 5: 5}

# Minutes after which an open task is escalated, by priority 1-5.
ESCALATION_MINUTES = {1: 1200, 2: 180, 3: 45, 4: 10, 5: 2}

# --- Tier 1 rule triage -------------------------------------------------------

# Critical patterns (threats; child-abuse terms). Each match is one "threat".
CRITICAL_PATTERNS = (
    r"(?i)\b(?:kill\s+(?:you|myself|yourself)|bomb\s+threat)\b",
    r"(?i)\b(?:child\s+porn|cp\s+links)\b",
)

# Spam regexes, in order; all but the link-shortener one ignore case.
SPAM_PATTERNS = (
    r"(?i)buy\s+now\s+\$\d+",
    r"(?i)click\s+here\s+to\s+win",
    r"(?i)free\s+(?:gift|money|iphone)",
    r"(?i)limited\s+time\s+offer",
    r"(?i)act\s+now\s+before",
    r"(?i)earn\s+\$\d+\s+(?:daily|weekly|hourly)",
    r"(?i)(?:crypto|bitcoin)\s+(?:investment|profit)",
    r"https?://bit\.ly/\w+",
    r"(?i)dm\s+me\s+for\s+(?:details|more)",
)

# Spam phrases matched as substrings of the lower-cased text.
SPAM_PHRASES = (
    "click here to claim your prize",
    "congratulations you have won",
    "wire transfer required",
)

# Profanity words, matched as whole words ignoring case.
PROFANITY_WORDS = ("fuck", "shit", "damn", "ass", "bitch")

# Domains whose links are blocked (exact host match after dropping "www.").
BLOCKED_DOMAINS = ("malware-site.com", "phishing-example.com", "spam-domain.net")

# (violation, severity, confidence) of each tier-1 rule.
CRITICAL_RULE = ("threat", 4, 0.99)
BLOCKED_DOMAIN_RULE = ("spam", 3, 0.95)
SPAM_RULE = ("spam", 2, 0.8)
PROFANITY_RULE = ("profanity", 1, 0.9)
DUPLICATE_RULE = ("spam", 1, 0.85)

# --- Tier 2 text scores -------------------------------------------------------

# Lexicons of the text scorer: terms found as substrings of the lower-cased text.
TOXICITY_TERMS = ("hate", "stupid", "idiot", "moron", "loser")
SPAM_TERMS = ("buy now", "click here", "free", "$$$", "limited time")
HARASSMENT_TERMS = ("you should", "you are a", "people like you")
VIOLENCE_TERMS = ("kill", "hurt", "attack", "fight", "destroy")
POSITIVE_TERMS = ("good", "great", "love", "happy", "wonderful")
NEGATIVE_TERMS = ("bad", "hate", "sad", "terrible", "awful")

# Weight of one lexicon hit per score.
TOXICITY_WEIGHT = 0.2
SPAM_WEIGHT = 0.25
HARASSMENT_WEIGHT = 0.3
VIOLENCE_WEIGHT = 0.25

# Score thresholds: (score column, threshold, violation, severity).
SCORE_RULES = (
    ("toxicity", 0.7, "harassment", 2),
    ("spam_probability", 0.8, "spam", 1),
    ("hate_speech", 0.6, "hate_speech", 3),
    ("harassment", 0.65, "harassment", 2),
    ("violence", 0.7, "violence", 3),
    ("adult_content", 0.75, "adult_content", 2),
)
IMAGE_RULES = (
    ("explicit_nudity", 0.7, "adult_content", 3),
    ("image_violence", 0.7, "violence", 3),
)
WEAPONS_RULE = ("violence", 2)

# Human review: low model confidence, or a score this close to its threshold.
REVIEW_CONFIDENCE = 0.5
BORDERLINE_MARGIN = 0.1
BORDERLINE_SCORES = (("toxicity", 0.7), ("hate_speech", 0.6), ("harassment", 0.65))

# Combined risk weights: triage confidence, model uncertainty, user risk.
TRIAGE_WEIGHT = 0.3
MODEL_WEIGHT = 0.5
REPUTATION_WEIGHT = 0.2
HUMAN_REVIEW_RISK = 0.6
HIGH_SEVERITY_REJECT_RISK = 0.7

# Risk profile of a user the service does not know.
UNKNOWN_USER_LEVEL = "normal"
UNKNOWN_USER_RISK = 0.5

# --- Reputation ---------------------------------------------------------------

# Per-minute and per-hour posting limits by risk level.
RATE_LIMITS = {
    "trusted": (20, 200),
    "normal": (10, 100),
    "watch": (5, 50),
    "restricted": (2, 20),
    "banned": (0, 0),
}
DEFAULT_STANDING = 50.0
DECAY_DAYS = 90.0

# --- Chat ---------------------------------------------------------------------

# Service-profile chat toxicity words (weight 0.25 each).
CHAT_TOXIC_WORDS = ("idiot", "stupid", "hate", "kill", "die")
# Windowed-profile chat toxicity words (weight 0.3 each).
WINDOWED_TOXIC_WORDS = ("hate", "stupid", "idiot", "kill")
# Chat phrases that are always blocked (lower-case substrings).
CHAT_BLOCKED_PHRASES = ("buy followers", "free robux", "click my link")

# Channel baseline and spike rates (messages per second).
CHANNEL_BASELINE_RATE = 10.0
CHANNEL_SPIKE_RATE = 50.0

# Alert rules: (rule, threshold, comparison, hold minutes).
ALERT_RULES = (
    ("high_latency", 500.0, ">", 5),
    ("low_sla", 90.0, "<", 10),
    ("high_rejection", 20.0, ">", 15),
    ("queue_backlog", 100.0, ">", 10),
    ("chat_latency", 10.0, ">", 2),
)

# Retry delays in seconds after failures 1-3; the fourth goes to manual review.
RETRY_DELAYS_SECONDS = (5, 30, 120)

# Storage tiers: maximum age in days for hot, warm and cold data.
RETENTION_DAYS = (("hot", 30), ("warm", 90), ("cold", 365))
