"""Registry of all jobs, grouped by area."""

from halfstar.plans import (
    consolidation,
    deliveries,
    effects,
    evaluation,
    exports,
    factors,
    holdout,
    ingest,
    profile,
    quality,
    refinements,
    report,
    serving,
    sketches,
    structure,
    trends,
    tuning,
    upkeep,
)
from halfstar.streaming import activity, files, monitoring, outcomes

JOB_GROUPS = {
    "Loading": [
        exports.archive_to_tuned_model,
        exports.prepare_rating_sets,
        consolidation.consolidate_rating_files,
        ingest.inventory_files,
        ingest.find_copied_files,
        ingest.check_archives,
        ingest.check_archive_files,
        ingest.list_archive_members,
        ingest.list_archive_lines,
        ingest.list_file_lines,
        ingest.load_rating_files,
        ingest.reject_rating_lines,
        ingest.quarantine_rating_files,
        ingest.load_movie_files,
        ingest.load_catalogue,
        ingest.trace_catalogue_changes,
        ingest.enrich_ratings,
    ],
    "Data quality": [
        quality.audit_ratings,
        quality.audit_holdout,
        quality.parse_catalogue,
        quality.rerating_consistency,
    ],
    "Profiles and trends": [
        profile.profile_ratings,
        profile.table_shape,
        profile.count_given_ratings,
        profile.count_genre_mentions,
        profile.top_titles,
        profile.top_ratings,
        profile.count_whole_stars,
        profile.explore_ratings,
        profile.user_activity,
        profile.movie_activity,
        profile.activity_deciles,
        profile.genre_cell_support,
        profile.genre_profile,
        trends.rating_trend_by_month,
        trends.rating_trend_by_age,
    ],
    "Holdouts": [
        holdout.split_quantile_strata,
        holdout.split_stratified,
        holdout.split_warm_holdout,
        holdout.repair_holdout,
    ],
    "Effects": [
        effects.effect_movie,
        effects.effect_user,
        effects.effect_genre,
        effects.effect_single_genre,
        effects.effect_movie_age,
        effects.residualize_ratings,
        effects.fit_joint_effects,
        effects.predict_new_movie_effect,
    ],
    "Tuning": [
        tuning.train_tuned_model,
        tuning.find_lambda_ranges,
        tuning.sweep_movie,
        tuning.sweep_user,
        tuning.sweep_genre,
        tuning.sweep_joint_grid,
    ],
    "Evaluation": [
        evaluation.validation_errors,
        evaluation.compare_basic_regularized,
        evaluation.compare_genre_models,
        evaluation.error_by_support,
        evaluation.prediction_calibration,
        evaluation.bootstrap_rmse_interval,
        evaluation.ranking_quality,
        evaluation.blend_effects,
        evaluation.cross_validate_model,
        evaluation.backtest_by_year,
    ],
    "The report": [
        report.report_figures,
        report.report_activity_curves,
        report.report_tuning_curves,
        report.sweep_summary,
    ],
    "Serving": [
        serving.publish_model,
        serving.score_validation,
        serving.best_movies,
        serving.recommend_unrated,
        serving.recommend_from_tuned_model,
        serving.evaluate_recommendations,
        serving.rank_requested_movies,
        serving.similar_movies,
        refinements.predict_from_similar_movies,
        refinements.predict_from_segments,
    ],
    "Upkeep": [
        upkeep.merge_catalogue,
        upkeep.merge_rating_feed,
        upkeep.fold_in_users,
        upkeep.refresh_genre_effects,
        deliveries.update_model_from_deliveries,
    ],
    "Structure and factors": [
        structure.activity_core,
        structure.rating_graph_components,
        structure.residual_singular_values,
        structure.cluster_users,
        structure.cluster_movies,
        factors.factorize_residuals,
        factors.tune_factor_model,
        factors.recommend_by_factors,
        factors.serve_factor_model,
    ],
    "Estimates": [
        sketches.approx_cardinalities,
        sketches.approx_audience_rollup,
        sketches.approx_residual_quantiles,
        sketches.approx_frequent_titles,
    ],
    "Streams": [
        files.stream_rating_files,
        monitoring.stream_movie_effects,
        monitoring.stream_score_feed,
        monitoring.stream_daily_error,
        outcomes.stream_request_outcomes,
        activity.stream_current_ratings,
        activity.stream_rating_sessions,
        activity.stream_top_titles,
    ],
}

JOBS = {job.__name__: job for jobs in JOB_GROUPS.values() for job in jobs}
