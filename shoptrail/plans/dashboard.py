"""Precompute and save dashboard tables so that charting tools can read them directly."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from shoptrail import defaults
from shoptrail.errors import MissingInputError
from shoptrail.functions import named
from shoptrail.operators import distributions, kpis, pca, scaling, segments, similarity
from shoptrail.plans.profiling import load_profiles
from shoptrail.plans.report import SavedReport
from shoptrail.plans.segmentation import Segmentation
from shoptrail.plans.workspace import Workspace
from shoptrail.schemas import FEATURES
from shoptrail.session import run_concurrently
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import read_table, save_table

log = logging.getLogger(__name__)

Input = TypeVar("Input")
Views = Mapping[str, DataFrame]

# The column summed for each view's control total, used as a quick check for content changes.
CONTROL_COLUMNS = {
    "global_kpis": "avg_ticket",
    "top_brands": "revenue",
    "hourly_stats": "mean_price",
    "monthly_stats": "revenue",
    "pca_projection": "pc1",
    "pca_explained_variance": "variance_share",
    "segment_radar": "z_total_spend",
    "similarity_block": "similarity",
    "segment_box_stats": "median_value",
    "segment_histogram": "users",
    "segment_summary": "mean_value",
}

# Views that require every model feature.
MODEL_VIEWS = ("similarity_block", "segment_radar")


def _build_sales_views(report: SavedReport) -> Views:
    return {
        "global_kpis": kpis.with_average_ticket(report.totals()),
        "top_brands": report.table("revenue_by_brand"),
        "hourly_stats": report.table("hourly_stats"),
        "monthly_stats": report.table("monthly_stats"),
    }


def _build_heatmap_views(profiles: DataFrame) -> Views:
    matrix = similarity.similarity_matrix(
        scaling.sample_vectors(profiles), defaults.HEAT_MAP_SIZE
    )
    return {"similarity_block": matrix}


def _build_pca_views(
    members: DataFrame, segment: int | None, features: Sequence[str]
) -> Views:
    projection, components = pca.segment_map(members, features)
    return {
        "pca_projection": segments.filter_by_segment(projection, segment),
        "pca_explained_variance": components.explained_variance(members.sparkSession),
    }


def _build_radar_views(profiles: DataFrame, members: DataFrame, count: int) -> Views:
    vectors = scaling.fit_scaler(profiles, for_new_profiles=False).transform(
        members, keep=["segment"]
    )
    return {"segment_radar": segments.segment_radar(vectors, count)}


def _build_distribution_views(members: DataFrame, features: Sequence[str]) -> Views:
    return {
        "segment_box_stats": distributions.box_stats(members, features),
        "segment_summary": segments.segment_summary(members, features),
    }


def _build_histogram_views(members: DataFrame, feature: str) -> Views:
    return {"segment_histogram": distributions.histogram(members, feature)}


def _save_panels(
    spark: SparkSession,
    get_path: Callable[[str], str],
    view_builders: Sequence[Callable[[], Views]],
) -> Views:
    def build_and_save(builder: Callable[[], Views]) -> Views:
        return {name: save_table(df, get_path(name)) for name, df in builder().items()}

    saved_views = run_concurrently(
        spark, *(partial(build_and_save, builder) for builder in view_builders)
    )
    return {name: df for views in saved_views for name, df in views.items()}


def save_model_views(
    workspace: Workspace,
    profiles: DataFrame,
    labels: DataFrame | None,
    count: int = defaults.NUM_SEGMENTS,
) -> Views:
    """Save the ``MODEL_VIEWS`` from complete profiles. Later refreshes fall back to them if a feature is missing."""
    view_builders = [partial(_build_heatmap_views, profiles)]
    if labels is not None:
        view_builders.append(
            partial(
                _build_radar_views,
                profiles,
                segments.label(profiles, labels, count),
                count,
            )
        )
    return _save_panels(profiles.sparkSession, workspace.model_view, view_builders)


def _load_existing_model_views(spark: SparkSession, workspace: Workspace) -> Views:
    saved_views = {
        name: _load_if_exists(partial(read_table, spark, workspace.model_view(name)))
        for name in MODEL_VIEWS
    }
    return {name: df for name, df in saved_views.items() if df is not None}


def save_views(
    spark: SparkSession,
    workspace: Workspace,
    *,
    report: SavedReport | None,
    profiles: DataFrame | None,
    labels: DataFrame | None,
    segment: int | None = None,
    feature: str = defaults.HISTOGRAM_FEATURE,
    count: int = defaults.NUM_SEGMENTS,
) -> Views:
    """Write each view whose inputs are available to its own table, and return the saved tables by name.

    ``segment`` filters the PCA projection, box plots, histogram and summary to one of the ``count`` segments.
    PCA is still fitted on all segments. ``feature`` selects the feature for the histogram.

    If the profiles are missing features, only the views supported by the available features are rebuilt, and the
    most recently saved ``MODEL_VIEWS`` are reused.
    """
    if feature not in FEATURES:
        raise ValueError(
            f"The histogram's feature must be one of {', '.join(FEATURES)}"
        )
    if segment is not None and segment not in range(count):
        raise ValueError(f"The segment must be from 0 to {count - 1}")

    view_builders = []
    if report is not None:
        view_builders.append(partial(_build_sales_views, report))
    available_features = [
        name for name in FEATURES if profiles is not None and name in profiles.columns
    ]
    if len(available_features) == len(FEATURES):
        view_builders.append(
            partial(save_model_views, workspace, profiles, labels, count)
        )
    elif profiles is not None:
        log.warning(
            "The profiles lack %s",
            ", ".join(name for name in FEATURES if name not in available_features),
        )
        view_builders.append(partial(_load_existing_model_views, spark, workspace))
    if available_features and labels is not None:
        members = materialize(
            segments.label(
                profiles.selectExpr("user_id", *available_features), labels, count
            )
        )
        view_builders.append(
            partial(
                _build_distribution_views,
                segments.filter_by_segment(members, segment),
                available_features,
            )
        )
        if feature in available_features:
            view_builders.append(
                partial(
                    _build_histogram_views,
                    segments.filter_by_segment(members, segment),
                    feature,
                )
            )
        if len(available_features) >= pca.MAP_AXES:
            view_builders.append(
                partial(_build_pca_views, members, segment, available_features)
            )
    return _save_panels(spark, workspace.view, view_builders)


def control_totals(views: Views) -> DataFrame:
    """Return each view's row count and the sum of absolute values in its control column."""

    def compute_control_total(name: str) -> DataFrame:
        total = f"coalesce(sum(abs(double({CONTROL_COLUMNS[name]}))), 0D)"
        return views[name].agg(
            *named(view_name=f"'{name}'", row_count="count(*)", control_total=total)
        )

    return reduce(DataFrame.union, map(compute_control_total, views))


def _load_if_exists(load: Callable[[], Input]) -> Input | None:
    try:
        return load()
    except MissingInputError as error:
        log.warning("Skipping the views that need it: %s", error)
        return None


def refresh_dashboard(
    spark: SparkSession,
    workspace: Workspace,
    segment: int | None = None,
    feature: str = defaults.HISTOGRAM_FEATURE,
) -> Views:
    """Run :func:`save_views` on the pipeline outputs currently available in the workspace."""
    segmentation = Segmentation(spark, workspace)
    summary = _load_if_exists(segmentation.summary)
    return save_views(
        spark,
        workspace,
        report=_load_if_exists(lambda: SavedReport(spark, workspace.report)),
        profiles=_load_if_exists(lambda: load_profiles(spark, workspace, features=())),
        labels=segmentation.read("labels") if summary else None,
        segment=segment,
        feature=feature,
        count=summary["n_segments"] if summary else defaults.NUM_SEGMENTS,
    )
