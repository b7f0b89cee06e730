"""Every job that has reference SQL gives the same rows as DuckDB at sf0.01."""

import pytest

from natalis.plans import indicators, resampling, scoring, survey
from tests.oracle import assert_same

CASES = [
    (scoring, "confusion_counts"), (scoring, "classification_rates"),
    (scoring, "matthews_correlation"), (scoring, "pr_curve"), (scoring, "roc_auc"),
    (scoring, "average_precision"), (scoring, "select_threshold"), (scoring, "risk_tiers"),
    (scoring, "calibration_by_decile"), (scoring, "risk_tier_counts_by_region"),
    (indicators, "low_weight_by_province_year"), (indicators, "low_weight_by_wealth_quintile"),
    (indicators, "prenatal_visits_vs_low_weight"), (indicators, "anaemia_by_region"),
    (indicators, "program_coverage_by_quintile"), (indicators, "household_composition"),
    (indicators, "dedupe_stage_counts"), (indicators, "column_profile"),
    (indicators, "impute_adaptive"),
    (survey, "load_provinces"), (survey, "household_province_context"),
    (survey, "low_weight_label"), (survey, "head_spouse_roles"),
    (survey, "calendar_presence_flag"), (survey, "latest_household_version"),
    (survey, "decode_education_levels"), (survey, "key_integrity_report"),
    (resampling, "class_balance"), (resampling, "class_weights"), (resampling, "split_shares"),
    (resampling, "scale_features"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_sql(spark, sf_mid, module, name):
    df = getattr(module, name)(spark, sf_mid)
    assert_same(df, getattr(module, name.upper() + "_SQL"), sf_mid)


def test_content_dedupe_matches_sql(spark, sf_mid):
    assert_same(survey.content_dedupe_pregnancies(spark, sf_mid), survey.CONTENT_DEDUPE_SQL, sf_mid)


@pytest.mark.parametrize("module,name", [(scoring, "confusion_counts"), (indicators, "household_composition"),
                                         (survey, "key_integrity_report"),
                                         (indicators, "low_weight_by_province_year")])
def test_odd_tables_match_sql(spark, odd_dir, module, name):
    df = getattr(module, name)(spark, odd_dir)
    assert_same(df, getattr(module, name.upper() + "_SQL"), odd_dir)
