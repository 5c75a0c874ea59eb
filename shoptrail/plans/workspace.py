"""Layout of the shared output folder that jobs use to exchange results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from shoptrail.sources.scratch import create_scratch_folder


@dataclass(frozen=True)
class Workspace:
    """Output paths under ``root``, which must be on a file system accessible to all executors."""

    root: str

    @classmethod
    def temporary(cls, spark: SparkSession, purpose: str) -> "Workspace":
        """Create a workspace in shared scratch storage that lasts until the application ends."""
        return cls(create_scratch_folder(spark, purpose))

    @property
    def clean_events(self) -> str:
        """Path to the clean event table, partitioned by source file."""
        return f"{self.root}/clean_events"

    @property
    def streamed_events(self) -> str:
        """Path to the clean event table written by the streaming job."""
        return f"{self.stream('clean-events')}/table"

    @property
    def rejected_events(self) -> str:
        """Path to the raw events rejected during cleaning."""
        return f"{self.root}/quarantine/events"

    @property
    def unreadable_lines(self) -> str:
        """Path to the malformed CSV lines."""
        return f"{self.root}/quarantine/lines"

    @property
    def report(self) -> str:
        """Path to the JSON sales report, which also holds each phase's summary."""
        return f"{self.root}/report.json"

    @property
    def id_sketches(self) -> str:
        """Path to the user and product distinct-count sketches for each source file."""
        return f"{self.root}/id_sketches"

    @property
    def profiles(self) -> str:
        """Path to the profile table built from the ingested events."""
        return f"{self.root}/profiles"

    @property
    def file_profiles(self) -> str:
        """Path to the per-file user profiles, partitioned by source file."""
        return f"{self.root}/file_profiles"

    @property
    def merged_profiles(self) -> str:
        """Path to the merged per-file profiles, refreshed when files are redelivered."""
        return f"{self.root}/merged_profiles"

    @property
    def profile_store(self) -> str:
        """Path to the cumulative profiles across all seasons."""
        return f"{self.root}/profile_store"

    @property
    def segmentation(self) -> str:
        """Path to the segment labels, statistics and similarities."""
        return f"{self.root}/segmentation"

    @property
    def predicted_labels(self) -> str:
        """Path to the classifier's predicted segments for all users."""
        return f"{self.root}/predicted_labels"

    @property
    def audiences(self) -> str:
        """Path to the labelled profiles, partitioned by segment."""
        return f"{self.root}/audiences"

    def view(self, name: str) -> str:
        """Return the path to a dashboard table."""
        return f"{self.root}/dashboard/{name}"

    def model_view(self, name: str) -> str:
        """Return the path to the latest version of a dashboard table that requires all model features."""
        return f"{self.segmentation}/views/{name}"

    def stream(self, name: str) -> str:
        """Return the path to a streaming job's checkpoint and output."""
        return f"{self.root}/streams/{name}"
