"""Append-only text output, written by multiple tasks in parallel."""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, raise_error, when

from lectern.session import Setting
from lectern.sources.locations import Location, OwnedFolder

# Maximum lines per file. Each file is written by one task.
LINES_PER_FILE = Setting("spark.lectern.linesPerFile", 1_000_000)

_PART_FILE_PATTERN = re.compile(r"part-\d+-(\d+)\.txt")


class AppendOnlyText:
    """Text stored as a directory of part files in name order, each named for its first and last line (1-based).

    Files are committed atomically and in order, and are immutable afterwards. An interrupted write therefore leaves
    a valid prefix of the text, and the file names alone determine where to resume.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Location(spark, path)

    @property
    def length(self) -> int:
        """The number of lines written so far."""
        return max(
            (
                int(match[1])
                for match in map(_PART_FILE_PATTERN.fullmatch, self.folder.names())
                if match
            ),
            default=0,
        )

    def file_of(self, line_no: Column) -> Column:
        """Return the 0-based index of the new file a line belongs in, or a negative value if it is already written."""
        return floor((line_no - self.length - 1) / LINES_PER_FILE.of(self.folder.spark))

    def extend(self, lines: DataFrame) -> None:
        """Append the ``line_no, line`` rows past the current end. Line numbers must continue from it without gaps.

        No shuffle is needed if the input has a ``file`` column computed with ``file_of`` and is bucketed by it.
        """
        first_line_no = self.length + 1
        lines_per_file = LINES_PER_FILE.of(self.folder.spark)
        new_lines = lines.where(col("line_no") >= first_line_no)
        count, last_line_no = new_lines.agg(F.count("*"), F.max("line_no")).first()
        if not count:
            return
        if count != last_line_no - first_line_no + 1:
            raise ValueError(
                f"{count} lines up to number {last_line_no} do not continue {self.folder.path} from line {first_line_no}"
            )
        if "file" not in new_lines.columns:
            new_lines = new_lines.withColumn("file", self.file_of(col("line_no")))
        # This window also co-locates each file's lines in one partition.
        row_number = F.row_number().over(Window.partitionBy("file").orderBy("line_no"))
        is_in_sequence = col("line_no") == col("file") * lines_per_file + row_number + (
            first_line_no - 1
        )
        duplicate_error = raise_error(
            f"the lines for {self.folder.path} repeat a number"
        )
        validated_lines = new_lines.withColumn(
            "line", when(is_in_sequence, col("line")).otherwise(duplicate_error)
        )
        staging_dir = OwnedFolder(self.folder, "_draft")
        try:
            sorted_lines = validated_lines.sortWithinPartitions(
                "file", "line_no"
            ).select("file", "line")
            sorted_lines.write.partitionBy("file").option(
                "maxRecordsPerFile", lines_per_file
            ).text(staging_dir.path)
            for file_index, start in enumerate(
                range(first_line_no, last_line_no + 1, lines_per_file)
            ):
                partition_dir, end = staging_dir / f"file={file_index}", min(
                    start + lines_per_file - 1, last_line_no
                )
                [file_name] = partition_dir.names()
                (partition_dir / file_name).move_file_to(
                    self.folder / f"part-{start:015d}-{end:015d}.txt"
                )
        finally:
            staging_dir.remove()
