"""Reference SQL (DuckDB dialect) that states what some jobs return.

Each ``<name>.sql`` file computes the same result as the job of that name over
the same tables registered as views; the tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


# Shared sub-queries: the first copy of each post and of each chat message.
CONTENT = ("(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY content_id "
           "ORDER BY received_at, text_content NULLS FIRST, user_id NULLS FIRST, "
           "content_type NULLS FIRST, image_url NULLS FIRST, created_at NULLS FIRST) AS rn "
           "FROM posts) WHERE rn = 1)")
CHAT = ("(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY message_id "
        "ORDER BY ingest_ts, text NULLS FIRST, user_id NULLS FIRST, channel_id NULLS FIRST, "
        "sent_at NULLS FIRST) AS rn FROM chat_log) WHERE rn = 1)")


def load(name: str) -> str:
    """The SQL of ``name`` with the shared sub-queries filled in."""
    text = (_HERE / f"{name}.sql").read_text()
    for macro, source in MARTS.items():
        if "{{" + macro + "}}" in text:
            text = text.replace("{{" + macro + "}}", "(" + _strip_comments(load(source)) + ")")
    return text.replace("{{content}}", CONTENT).replace("{{chat}}", CHAT)


# Marts other reference queries build on.
MARTS = {"hourly": "hourly_moderation_metrics", "sla": "sla_performance", "risk": "user_risk_analysis",
         "staged_tasks": "stage_review_tasks", "activity": "activity_counters",
         "impact": "violation_impact", "reputation": "reputation_scores", "profiles": "risk_profiles",
         "signals": "chat_message_signals"}


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
