"""Erasing users from every table that holds or names them.

Deletion follows references: a user's posts take their results, tasks and verdicts
along, and those their scores and scans. Rows of others that only name an erased
user stay, without the name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modspark.sources.sinks import write_snapshot

# By which columns the rows of each table go, and which kind of erased id those hold.
ERASED_BY = {
    "accounts": {"id": "users"},
    "reputations": {"user_id": "users"},
    "posts": {"content_id": "content"},
    "chat_log": {"user_id": "users"},
    "mod_results": {"content_id": "content"},
    "model_scores": {"moderation_result_id": "results"},
    "image_scans": {"moderation_result_id": "results"},
    "violations_log": {"user_id": "users"},
    "review_tasks": {"user_id": "users", "content_id": "content"},
    "review_verdicts": {"content_id": "content", "task_id": "tasks"},
    "chat_decisions": {"user_id": "users"},
}
# Where rows that stay may name an erased user.
NAMED_IN = {"chat_log": "mentions", "mod_results": "moderator_id", "review_tasks": "assigned_to", "review_verdicts": "moderator_id"}


def _having(rows: DataFrame, column: str, ids: DataFrame, how: str) -> DataFrame:
    return rows.join(ids.select(F.col("id").alias(column)), column, how).select(rows.columns)


def erased_ids(tables: dict[str, DataFrame], users: DataFrame) -> dict[str, DataFrame]:
    """The ids of users (given), content, results and tasks that go, each as a frame (id)."""
    distinct = lambda rows, column: rows.select(F.col(column).alias("id")).where("id is not null").distinct()
    ids = {"users": distinct(users, users.columns[0])}
    ids["content"] = distinct(_having(tables["posts"], "user_id", ids["users"], "left_semi"), "content_id")
    ids["results"] = distinct(_having(tables["mod_results"], "content_id", ids["content"], "left_semi"), "id")
    tasks = [_having(tables["review_tasks"], column, ids[kind], "left_semi") for column, kind in ERASED_BY["review_tasks"].items()]
    ids["tasks"] = distinct(tasks[0].unionByName(tasks[1]), "id")
    return ids


def without_names(rows: DataFrame, column: str, users: DataFrame) -> DataFrame:
    """``rows`` without the ids of ``users`` in ``column``, and ``_changed`` where one was taken out.

    An id in a list is left out, any other becomes null. Rows that name nobody, which
    are most, aren't looked up: they would all meet in one task."""
    gone = F.coalesce("_changed", F.lit(False))
    is_list = rows.schema[column].dataType.typeName() == "array"
    names = F.coalesce(F.size(column) > 0, F.lit(False)) if is_list else F.col(column).isNotNull()
    others, rows = rows.where(~names).withColumn("_changed", F.lit(False)), rows.where(names)
    if not is_list:
        marked = rows.join(users.select(F.col("id").alias(column), F.lit(True).alias("_changed")), column, "left")
        return marked.select(*[F.when(~gone, F.col(c)).alias(c) if c == column else c for c in rows.columns], gone.alias("_changed")).unionByName(others)
    # Each different list is looked up once, however many rows have it.
    lists = rows.select(column).distinct()
    found = (lists.select(column, F.explode(column).alias("id")).join(users, "id", "left_semi")
                  .groupBy(column).agg(F.collect_set("id").alias("_gone")).withColumn("_changed", F.lit(True)))
    kept = F.filter(column, lambda x: ~F.coalesce(F.array_contains("_gone", x), F.lit(False)))
    marked = rows.join(found, column, "left")
    return marked.select(*[F.when(gone, kept).otherwise(F.col(c)).alias(c) if c == column else c for c in rows.columns], gone.alias("_changed")).unionByName(others)


def erase_users(tables: dict[str, DataFrame], users: DataFrame, root: str) -> DataFrame:
    """Write every table without ``users`` (one column of ids) under ``root`` and report what went.

    Returns (table_name, kept_rows, erased_rows, changed_rows). Each table is written
    to ``<root>/<name>.parquet``; a run over those tables erases nothing more."""
    spark = users.sparkSession
    ids = {}
    for kind, found in erased_ids(tables, users).items():
        write_snapshot(found, f"{root}/erased/{kind}")
        ids[kind] = spark.read.schema(found.schema).parquet(f"{root}/erased/{kind}")
    report = []
    for name, columns in ERASED_BY.items():
        kept = tables[name]
        for column, kind in columns.items():
            kept = _having(kept, column, ids[kind], "left_anti")
        changed = 0
        if name in NAMED_IN:
            marked = without_names(kept, NAMED_IN[name], ids["users"])
            kept, changed = marked.drop("_changed"), marked.where("_changed").count()
        path = f"{root}/{name}.parquet"
        write_snapshot(kept, path)
        rows = spark.read.schema(kept.schema).parquet(path).count()
        report.append((name, rows, tables[name].count() - rows, changed))
    return spark.createDataFrame(report, "table_name string, kept_rows long, erased_rows long, changed_rows long")
