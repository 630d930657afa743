"""A caller-supplied batch model runs over the tier-2 posts through Arrow
batches; with the lexicon model it agrees with the built-in text scorer."""

import os

import pytest

from modspark.operators.scoring import SCORE_COLUMNS
from modspark.plans import content as CJ


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lexicon_model_agrees_with_builtin_scores(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    plugged = {r.content_id: r for r in CJ.score_with_model(spark, base).collect()}
    builtin = {r.content_id: r for r in CJ.score_posts_text(spark, base).collect()}
    tier2 = {r.content_id for r in CJ.moderate_content_batch(spark, base).collect()
             if r.decision_source == "tier2_ml"}
    assert set(plugged) == tier2 and len(tier2) > 0
    for cid, r in plugged.items():
        for c in SCORE_COLUMNS:
            assert getattr(r, c) == pytest.approx(float(getattr(builtin[cid], c)), abs=1e-9), (cid, c)
