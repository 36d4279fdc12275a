"""Plan shapes: no row-at-a-time Python, no cartesian products, no nested-loop joins."""

import pytest

from reelspark.plans import ingest, modelling, profiles, splits
from tests.support import data_dir

PLANS = [profiles.rating_overview, profiles.title_profile, profiles.user_profile,
         profiles.genre_combo_profile, profiles.popularity_cohort_stats,
         profiles.rating_quality_report, profiles.quiz_summary, profiles.harsh_active_cohort,
         profiles.user_genre_lookup, modelling.rating_features_row_fallback,
         modelling.features_from_reference, modelling.regression_residuals,
         modelling.blend_weight_search, splits.stratified_holdout_flags,
         ingest.rating_lines_file_summary, ingest.catalogue_release_diff]
FORBIDDEN = ["BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("plan", PLANS, ids=lambda p: p.__name__)
def test_plan_shape(spark, plan):
    df = plan(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in text, word


def test_scan_prunes_columns_and_pushes_filters(spark):
    df = profiles.user_genre_lookup(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(genres,Horror)" in text
    overview = profiles.rating_overview(spark, data_dir("sf0.001"))
    assert "rated_at" not in overview._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("plan, by", [(profiles.title_profile, "total_ratings"), (profiles.user_profile, "total_ratings"),
                                      (profiles.genre_combo_profile, "mean_rating")], ids=lambda p: getattr(p, "__name__", p))
def test_profiles_come_highest_first(spark, plan, by):
    values = [r[by] for r in plan(spark, data_dir("odd")).collect()]
    known = [v for v in values if v is not None]
    assert len(known) > 5 and values == sorted(known, reverse=True) + [None] * (len(values) - len(known))
