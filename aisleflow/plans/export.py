"""Table exports as plain date-partitioned Parquet, for tools that cannot read version files."""

from collections import defaultdict
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from aisleflow.functions.clock import parse_partition_date
from aisleflow.schema import DATE, TEXT, record
from aisleflow.session import create_small_dataframe
from aisleflow.sources.files import HIGH_COMPRESSION_CODEC, Folder
from aisleflow.sources.table import NULL_PARTITION, Table, partition_of


class PlainExport:
    """A copy of a date-partitioned table, as Parquet files directly in ``event_date=*`` folders.

    The target must start without date partitions, and an export replaces only those it wrote.
    Updates are not atomic: a partition is briefly missing while it is swapped. The table's files
    are already split by date, so they are copied without a shuffle; compact a fragmented table
    first.
    """

    def __init__(self, table: Table, path: str):
        self._table = table
        self._target = Folder(table.spark, path)
        self._exported: dict[str, set[str]] = {}
        if self._target.names("event_date=*"):
            raise FileExistsError(
                f"{path} already holds an export; choose a new folder"
            )

    def _sources(self) -> dict[str, set[str]]:
        """Map each export partition to its source folders. Invalid dates are treated as null."""
        folder_partitions = [
            (folder, partition_of(folder)) for folder in self._table.folders()
        ]
        folders_df = create_small_dataframe(
            self._table.spark, folder_partitions, record(folder=TEXT, name=TEXT)
        )
        sources = defaultdict(set)
        for folder, day in folders_df.select(
            "folder", parse_partition_date(col("name"))
        ).collect():
            sources[f"event_date={day or NULL_PARTITION}"].add(folder)
        return dict(sources)

    def update(self) -> list[str]:
        """Update the export incrementally and return the new or changed partition folders."""
        sources = self._sources()
        staging_dir = f"_draft-{uuid4().hex}"
        changed_partitions = sorted(
            name for name in sources if sources[name] != self._exported.get(name)
        )
        changed_df = self._table.read(
            [folder for name in changed_partitions for folder in sources[name]]
        )
        export_df = changed_df.withColumn(
            "event_date", parse_partition_date(self._table.partition())
        )
        writer = export_df.write.partitionBy("event_date").option(
            "compression", HIGH_COMPRESSION_CODEC
        )
        writer.option("maxRecordsPerFile", self._table.max_file_rows)
        writer.parquet(f"{self._target.path}/{staging_dir}")
        for name in [*changed_partitions, *(self._exported.keys() - sources.keys())]:
            if name in self._exported:
                self._target.discard(name)
                del self._exported[name]
            if self._target.exists(f"{staging_dir}/{name}"):
                self._target.move(f"{staging_dir}/{name}", name)
                self._exported[name] = sources[name]
        self._target.discard(staging_dir)
        return changed_partitions

    def read(self) -> DataFrame:
        """Read all exported partitions as an external Parquet reader would."""
        column_types = {field.name: field.dataType for field in self._table.schema}
        schema = record(**column_types | {"event_date": DATE})
        spark = self._table.spark
        if not self._target.names("event_date=*"):
            return create_small_dataframe(spark, [], schema)
        reader = spark.read.schema(schema).option("basePath", self._target.path)
        return reader.parquet(f"{self._target.path}/event_date=*")
