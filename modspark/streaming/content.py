"""Content stream: broker records to decisions, scores, review tasks and
dead letters, with the duplicate-text history kept across micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modspark.operators import decisions as D
from modspark.operators import scoring as S
from modspark.plans import common
from modspark.sources import ingest as I
from modspark.sources.tables import POST_TIEBREAK, content_events, first_copy, read_table
from modspark.streaming.common import read_batches, run_to_end, write_batch


def moderate_content_stream(spark: SparkSession, base: str, stream: DataFrame, root: str,
                            as_of=common.AS_OF) -> DataFrame:
    """Moderate content events as they arrive.

    Per micro-batch: decode and route records, write dead letters, keep one
    event per content id, moderate against static profiles and image scores,
    treat texts seen in earlier batches as duplicates, and write results,
    model scores, review tasks and new text hashes, each as the batch's
    partition. An event redelivered in a later batch is not decided again.
    """
    profiles = common.profiles(spark, base, as_of)
    by_url = S.image_scores_by_url(content_events(spark, base, ["image_url", "media_urls"]), read_table(spark, base, "mod_results"),
                                   read_table(spark, base, "image_scans"))
    paths = {k: f"{root}/{k}" for k in ("results", "scores", "tasks", "dead_letters", "hashes")}

    def handle(batch: DataFrame, batch_id: int) -> None:
        routed = I.route_records(batch).persist()
        write_batch(I.dead_letters_of(routed), paths["dead_letters"], batch_id)
        events = I.content_events_of(routed, with_arrival=True).drop("topic", "partition", "offset")
        events = first_copy(events, "content_id", "received_at", POST_TIEBREAK)
        stored = read_batches(spark, paths["results"])
        if stored is not None:  # a redelivered event keeps the decision it has
            events = events.join(stored.where(F.col("batch_id") != batch_id).select("content_id"), "content_id", "left_anti")
        seen = read_batches(spark, paths["hashes"])
        prior = seen.where(F.col("batch_id") != batch_id) if seen is not None else None
        decided = D.moderate_content(events, profiles, by_url, prior_hashes=prior).persist()
        write_batch(decided.drop("text_content"), paths["results"], batch_id)
        write_batch(decided.where(F.col("ml_scores").isNotNull())
                    .select(F.col("id").alias("moderation_result_id"), "ml_scores.*"), paths["scores"], batch_id)
        write_batch(D.review_tasks_of(decided), paths["tasks"], batch_id)
        write_batch(decided.where(~F.col("fast_approved")).select("text_md5").distinct(), paths["hashes"], batch_id)
        decided.unpersist()
        routed.unpersist()

    run_to_end(stream.writeStream.foreachBatch(handle), f"{root}/checkpoint")
    return read_batches(spark, paths["results"]).drop("batch_id")
