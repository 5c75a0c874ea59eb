"""Run the pipeline from CSV exports to segments in three phases, each of which can be run or rerun on its own.

Phases exchange data only through the workspace, so an interrupted run can be resumed by running the unfinished
phases. A phase fails with a clear error if its upstream output is missing or incomplete.
"""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import dropwhile, takewhile

from pyspark.sql import SparkSession

from shoptrail import defaults
from shoptrail.errors import InputError, MissingInputError
from shoptrail.plans import ingest, profiling, segmentation
from shoptrail.plans.report import load_report, update_report
from shoptrail.plans.workspace import Workspace
from shoptrail.sources.event_files import MONTHLY_FILES

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Settings:
    """Input and model settings for a pipeline run."""

    input_folder: str | None = None
    """Folder containing the CSV exports. Required only by the ingest phase."""
    file_names: Sequence[str] = MONTHLY_FILES
    in_parts: bool = False
    """Whether to treat a folder of ``part-...`` files as a single export."""
    exact_profiles: bool = False
    sample_size: int | None = None
    """Segment only this many users, and save their similarity matrix. By default, all users are segmented."""
    segments: int = defaults.NUM_SEGMENTS
    seed: int = defaults.SEED


def _run_ingest(spark: SparkSession, workspace: Workspace, settings: Settings) -> dict:
    if settings.input_folder is None:
        raise MissingInputError("The ingest phase needs an input folder")
    return ingest.ingest(
        spark,
        settings.input_folder,
        workspace,
        settings.file_names,
        in_parts=settings.in_parts,
    )


def _run_profiling(
    spark: SparkSession, workspace: Workspace, settings: Settings
) -> dict:
    profiles = profiling.profile(spark, workspace, exact=settings.exact_profiles)
    return {"profiled_users": profiles.count()}


def _run_segmentation(
    spark: SparkSession, workspace: Workspace, settings: Settings
) -> dict:
    profiles = profiling.load_profiles(spark, workspace)
    model_params = {"count": settings.segments, "seed": settings.seed}
    if settings.sample_size is None:
        return segmentation.segment_everyone(
            profiles, workspace, **model_params
        ).summary()
    return segmentation.segment_sample(
        profiles, workspace, settings.sample_size, **model_params
    ).summary()


PHASES = {
    "ingest": _run_ingest,
    "profile": _run_profiling,
    "segment": _run_segmentation,
}


def _load_finished_phases(spark: SparkSession, workspace: Workspace) -> list[str]:
    return load_report(spark, workspace.report).get("finished_phases", [])


def get_pending_phases(spark: SparkSession, workspace: Workspace) -> list[str]:
    """Return the phases needed to resume a run, starting from the first one that is incomplete or stale."""
    finished_phases = _load_finished_phases(spark, workspace)
    return list(dropwhile(lambda phase: phase in finished_phases, PHASES))


def _run_phase(
    spark: SparkSession, workspace: Workspace, name: str, phase_fn: Callable[[], dict]
) -> dict:
    """Run one phase, keeping the report's summaries and ``finished_phases`` accurate at every step."""
    finished_phases = _load_finished_phases(spark, workspace)
    finished_upstream = [
        phase
        for phase in takewhile(lambda phase: phase != name, PHASES)
        if phase in finished_phases
    ]
    update_report(spark, workspace.report, {"finished_phases": finished_upstream})

    start_time = time.monotonic()
    try:
        summary = phase_fn()
    except InputError:
        # Phases validate input before writing, so restore the state: a mistyped path must not invalidate finished work.
        update_report(spark, workspace.report, {"finished_phases": finished_phases})
        raise
    summary[f"{name}_seconds"] = round(time.monotonic() - start_time, 2)
    update_report(
        spark,
        workspace.report,
        {**summary, "finished_phases": [*finished_upstream, name]},
    )
    log.info("Finished the %s phase: %s", name, summary)
    return summary


def run(
    spark: SparkSession,
    workspace: Workspace,
    settings: Settings = Settings(),
    phases: Sequence[str] = tuple(PHASES),
) -> dict:
    """Run the selected phases in pipeline order and return their merged summaries.

    Each phase's summary and duration in seconds are merged into the saved report as soon as it finishes.
    If a phase fails, the run stops and the error propagates.
    """
    unknown_phases = [phase for phase in phases if phase not in PHASES]
    if unknown_phases:
        raise ValueError(
            f"Unknown phase {unknown_phases[0]!r}; the phases are {', '.join(PHASES)}"
        )
    summaries = {}
    for name, phase_fn in PHASES.items():
        if name in phases:
            summaries |= _run_phase(
                spark, workspace, name, partial(phase_fn, spark, workspace, settings)
            )
    return summaries


def reingest(
    spark: SparkSession,
    workspace: Workspace,
    input_folder: str,
    *,
    in_parts: bool = False,
) -> dict:
    """Rerun the ingest phase for redelivered exports only, and mark downstream phases as pending."""
    phase_fn = partial(
        ingest.reingest, spark, input_folder, workspace, in_parts=in_parts
    )
    return _run_phase(spark, workspace, "ingest", phase_fn)
