"""Resume a pipeline by skipping steps that already completed on the same input."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from tallyhouse import __version__
from tallyhouse.sources.files import read_files
from tallyhouse.sources.filesystem import Location

logger = logging.getLogger(__name__)

_FINGERPRINT_FILE = "_BUILT_FROM"


class ResumableRun:
    """A run over the files under ``source`` in which each step overwrites its output directories.

    Completed outputs get a marker file with a fingerprint of the input listing and library version.
    Overwriting a directory deletes its marker, so partial output is never treated as complete.
    """

    def __init__(self, spark: SparkSession, source: str, **metadata: object) -> None:
        files_df = read_files(spark, source)
        checksum_expr = bit_xor(xxhash64("file", "size", "modified_at"))
        file_count, checksum = files_df.select(count("*"), checksum_expr).first()
        self._spark = spark
        self._fingerprint = (
            f"version={__version__} files={file_count} checksum={checksum} {metadata}"
        )

    def step(
        self, output_dirs: Sequence[str], build: Callable[[], object], **options: object
    ) -> None:
        """Call ``build`` unless all ``output_dirs`` were built with the same input and options."""
        fingerprint = f"{self._fingerprint} options={options}"
        markers = [
            Location(self._spark, f"{path}/{_FINGERPRINT_FILE}") for path in output_dirs
        ]
        if all(marker.read_text() == fingerprint for marker in markers):
            logger.info("up to date: %s", ", ".join(output_dirs))
            return
        build()
        for marker in markers:
            marker.write_text(fingerprint)
