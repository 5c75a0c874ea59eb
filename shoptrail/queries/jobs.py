"""End-to-end jobs over the tables in a data directory. Each job reads back and returns its saved output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.operators import cleaning, kpis, profiles
from shoptrail.plans import dashboard, ingest, profiling, segmentation
from shoptrail.plans.report import SavedReport, build_sales_report, update_report
from shoptrail.plans.workspace import Workspace
from shoptrail.queries import inputs
from shoptrail.sources.tables import save_table


def profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the cleaned events, then build user profiles per source file and merge them."""
    workspace = Workspace.temporary(spark, "profiling")
    ingest.save_clean_events(inputs.table(spark, data_dir, "shop_events"), workspace)
    return profiling.profile(spark, workspace)


def segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment a sample of the stored profiles, save labels, statistics and similarities, and return the labels."""
    # Infer the schema so that a missing feature column is rejected. An explicit schema would read it as nulls.
    stored_profiles = spark.read.parquet(inputs.location(data_dir, "stored_profiles"))
    output_tables = segmentation.segment_sample(
        stored_profiles, Workspace.temporary(spark, "segments")
    )
    return output_tables.read("labels").drop("distance")


def segment_all_users_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build exact profiles from the event log and assign every user to a segment."""
    workspace = Workspace.temporary(spark, "segments")
    all_profiles = save_table(
        profiles.user_profiles(inputs.events(spark, data_dir)), workspace.profiles
    )
    labels = segmentation.segment_everyone(all_profiles, workspace).read("labels")
    return all_profiles.join(labels, "user_id").select(
        "user_id", "frequency", "total_spend", "segment"
    )


def dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the sales report and all dashboard views, and return each view's row count and control total."""
    workspace = Workspace.temporary(spark, "dashboard")
    update_report(
        spark, workspace.report, build_sales_report(inputs.events(spark, data_dir))
    )
    views = dashboard.save_views(
        spark,
        workspace,
        report=SavedReport(spark, workspace.report),
        profiles=inputs.profiles(spark, data_dir),
        labels=inputs.labels(spark, data_dir),
    )
    return dashboard.control_totals(views)


def reingest_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the cleaned events, overwrite the data of resent files, and return KPIs per source file."""
    workspace = Workspace.temporary(spark, "reingest")
    original_events, resent_events = (
        inputs.table(spark, data_dir, name) for name in ("shop_events", "resent_events")
    )
    ingest.save_clean_events(original_events, workspace)
    resent_indices = [
        row.file_idx for row in resent_events.select("file_idx").distinct().collect()
    ]
    ingest.overwrite_source_files(resent_events, resent_indices, workspace)
    source_files = original_events.union(resent_events).select(
        "file_idx", col("file_idx").isin(resent_indices).alias("replaced")
    )
    file_kpis = kpis.compute_kpis(
        ingest.load_clean_events(spark, workspace), ["file_idx"]
    )
    return source_files.distinct().join(file_kpis, "file_idx", "left").fillna(0)


def refresh_profiles_after_resend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the merged profiles, reprocess only the resent files, and return each user's profile and change type."""
    store = profiling.RefreshableProfiles(spark, Workspace.temporary(spark, "refresh"))
    store.build(inputs.events(spark, data_dir))
    resent_events = inputs.table(spark, data_dir, "resent_events")
    resent_indices = [
        row.file_idx for row in resent_events.select("file_idx").distinct().collect()
    ]
    actions = store.refresh(cleaning.clean_events(resent_events), resent_indices)
    return actions.join(store.read(), "user_id", "full").fillna("keep", ["action"])


def upsert_profile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a profile store from the stored profiles, then upsert the current season from the event log."""
    store = profiling.ProfileStore(
        spark, Workspace.temporary(spark, "store").profile_store
    )
    store.add_season("stored", inputs.profiles(spark, data_dir))
    store.add_season("current", profiles.user_profiles(inputs.events(spark, data_dir)))
    return store.read()
