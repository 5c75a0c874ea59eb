"""Read a list of text files on the executors, regardless of file name or compression codec."""

import math
import re
import uuid
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources import files
from shoptrail.sources.files import StoredFile

# Spark skips file names starting with "_" or ".", and Hadoop parses a colon in a name as a URI scheme separator.
_UNSUPPORTED_PATH_PATTERN = re.compile(r"/[_.][^/]*\Z|(?<!/)/[^/]*:")

# Hadoop also cannot build the checksum path for a local file with a colon in its name.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.checksum.verify": "false",
    "fs.file.impl.disable.cache": "true",
}

# Split size for reading first lines. It is increased if the total number of splits would exceed MAX_SPLITS.
HEAD_BYTES = 1 << 20
MAX_SPLITS = 1 << 16

# Hadoop allows a file's last split to exceed the split size by this factor.
_SPLIT_SLOP = 1.1
_NO_SPLIT_BYTES = 1 << 62


class TextFileReader:
    """Reader for text files. Files with unsupported names are read in place via aliases in a ViewFs mount table."""

    def __init__(self, spark: SparkSession, input_files: Iterable[StoredFile]):
        self._spark = spark
        self._locations = {}
        self._options = {}
        mount_table = f"exports{uuid.uuid4().hex}"
        for file_idx, file in enumerate(input_files):
            self._locations[file] = file.location
            if _UNSUPPORTED_PATH_PATTERN.search(file.location):
                # Preserve the file extension, which determines the compression codec.
                alias = f"{file_idx}-{re.sub('[^A-Za-z0-9.]', '-', file.location.rpartition('/')[2])}"
                self._locations[file] = f"viewfs://{mount_table}/{alias}"
                self._options[f"fs.viewfs.mounttable.{mount_table}.link./{alias}"] = (
                    files.uri(spark, file.location)
                )
                self._options |= _NO_CHECKSUM_OPTIONS

    def uri(self, file: StoredFile) -> str:
        """Return the file's URI as it appears in the ``_metadata.file_path`` column of :meth:`lines`."""
        return files.uri(self._spark, self._locations[file])

    def lines(self, input_files: Iterable[StoredFile]) -> DataFrame:
        """Read the lines of the given files into a ``value`` column."""
        return self._spark.read.options(**self._options).text(
            self._patterns(input_files), recursiveFileLookup=True
        )

    def first_lines(self) -> dict[StoredFile, str]:
        """Return the first line of each file, or an empty string for an empty file.

        Spark streams the entire split to a task even after the task stops reading. Uncompressed files are therefore
        divided into small splits, and a task runs only on the first split of each file.
        """
        sc = self._spark.sparkContext
        codec_factory = sc._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            sc._jsc.hadoopConfiguration()
        )
        to_split, unsplit = [], []
        for file, location in self._locations.items():
            if (
                file.size > HEAD_BYTES
                and codec_factory.getCodec(sc._jvm.org.apache.hadoop.fs.Path(location))
                is None
            ):
                to_split.append(file)
            elif file.size:
                unsplit.append(file)
        split_bytes = max(
            HEAD_BYTES,
            1 << (sum(file.size for file in to_split) // MAX_SPLITS).bit_length(),
        )
        return (
            dict.fromkeys(self._locations, "")
            | self._heads(to_split, split_bytes)
            | self._heads(unsplit, _NO_SPLIT_BYTES)
        )

    def _heads(
        self, input_files: Sequence[StoredFile], split_bytes: int
    ) -> dict[StoredFile, str]:
        if not input_files:
            return {}
        prefix = "mapreduce.input.fileinputformat"
        ordered_splits_conf = {
            f"{prefix}.inputdir": ",".join(
                re.sub(r"([\\,])", r"\\\1", path)
                for path in self._patterns(input_files)
            ),
            f"{prefix}.split.minsize": str(split_bytes),
            f"{prefix}.split.maxsize": str(split_bytes),
            f"{prefix}.list-status.num-threads": "1",
        }
        lines_rdd = self._spark.sparkContext.newAPIHadoopRDD(
            "org.apache.hadoop.mapreduce.lib.input.TextInputFormat",
            "org.apache.hadoop.io.LongWritable",
            "org.apache.hadoop.io.Text",
            conf=self._options | ordered_splits_conf,
            batchSize=1,
        )
        split_counts = (
            1 + max(0, math.ceil(file.size / split_bytes - _SPLIT_SLOP))
            for file in input_files
        )
        *first_split_ids, total_splits = accumulate(split_counts, initial=0)
        if total_splits != lines_rdd.getNumPartitions():
            raise OSError("Some of the text files have changed since they were listed")
        first_lines = self._spark.sparkContext.runJob(
            lines_rdd, lambda lines: [next(lines, (0, ""))[1]], first_split_ids
        )
        return dict(zip(input_files, first_lines, strict=True))

    def _patterns(self, input_files: Iterable[StoredFile]) -> Sequence[str]:
        return [files.escape_glob(self._locations[file]) for file in input_files]
