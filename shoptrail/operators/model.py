"""A segmentation model that can be saved and reloaded to assign segments to new profiles."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import kmeans
from shoptrail.operators.scaling import Scaler
from shoptrail.sources import files


@dataclass(frozen=True)
class SegmentModel:
    """A fitted scaler and the cluster centres in its z-score space."""

    scaler: Scaler
    centres: kmeans.Centres

    def score(self, profiles: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return each user's nearest centre and distance to it. Nothing is fitted, so streaming input is supported."""
        assigned = kmeans.assign(self.scaler.transform(profiles, keep), self.centres)
        return assigned.select("user_id", "centre_id", "distance", *keep)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single JSON document."""
        centres = [
            {"centre_id": centre_id, "z_scores": list(point)}
            for centre_id, point in self.centres.items()
        ]
        files.write_json(
            spark, path, {"scaler": asdict(self.scaler), "centres": centres}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentModel":
        """Load a model written by :meth:`save`."""
        saved = files.read_json(spark, path)
        return cls(
            Scaler(**saved["scaler"]),
            {centre["centre_id"]: centre["z_scores"] for centre in saved["centres"]},
        )
