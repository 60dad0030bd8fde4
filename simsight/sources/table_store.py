"""A store of named tables as a Spark data source, addressed by options instead of a path.

    spark.dataSource.register(TableStore)
    df.write.format(TableStore.name()).option("table", "daily_kpis").option("location", url).mode("overwrite").save()
    spark.read.format(TableStore.name()).option("table", "daily_kpis").option("location", url).load()

`location` is a folder that the driver and all executors reach, as a URL that
pyarrow can open (file, hdfs, s3, gs). Tasks write part files there. Only when
all of them have succeeded does the driver write a commit record, which lists the
files that now make up the table. Readers follow the latest record, so they see
a write whole or not at all, and replaced rows are gone with it. Files of earlier
commits stay until the owner of the store removes them.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType


class StoredTable:
    """One table of the store: its folder, part files and commit records."""

    def __init__(self, options: dict[str, str]):
        missing = [name for name in ("table", "location") if not options.get(name)]
        if missing:
            raise ValueError(f"option(s) missing: {', '.join(missing)}")
        self.name = options["table"]
        self.files, root = fs.FileSystem.from_uri(options["location"].rstrip("/"))
        self.folder = f"{root}/{self.name}"

    def latest(self) -> dict | None:
        """The latest commit record: schema and files."""
        found = self.files.get_file_info(fs.FileSelector(f"{self.folder}/commits", allow_not_found=True))
        records = [f.path for f in found if f.path.endswith(".json")]
        if not records:
            return None
        with self.files.open_input_stream(max(records)) as stream:
            return json.loads(stream.read())

    def commit(self, schema: StructType, parts: list[str]) -> None:
        """Makes the table consist of these files, in one step."""
        self.files.create_dir(f"{self.folder}/commits")
        record = f"{self.folder}/commits/{time.time_ns():020d}-{uuid.uuid4().hex}"
        with self.files.open_output_stream(f"{record}.new") as stream:
            stream.write(json.dumps({"schema": schema.json(), "files": parts}).encode())
        self.files.move(f"{record}.new", f"{record}.json")


@dataclass
class Written(WriterCommitMessage):
    """The part file of one task; None if it had no rows."""

    part: str | None


class StoreWriter(DataSourceArrowWriter):
    def __init__(self, table: dict[str, str], schema: StructType, overwrite: bool):
        self.table, self.schema, self.overwrite = table, schema, overwrite

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        table, part, writer = StoredTable(self.table), None, None
        for batch in iterator:
            if writer is None:
                part = f"{table.folder}/part-{uuid.uuid4().hex}.parquet"
                table.files.create_dir(table.folder)
                writer = pq.ParquetWriter(part, batch.schema, filesystem=table.files)
            writer.write_batch(batch)
        if writer:
            writer.close()
        return Written(part)

    def commit(self, messages: list[Written | None]) -> None:
        table = StoredTable(self.table)
        parts = [m.part for m in messages if m and m.part]
        earlier = None if self.overwrite else table.latest()
        table.commit(self.schema, (earlier["files"] if earlier else []) + parts)

    def abort(self, messages: list[Written | None]) -> None:
        """Removes what the tasks of this write have stored."""
        table = StoredTable(self.table)
        for message in messages:
            if message and message.part:
                table.files.delete_file(message.part)


class StoreReader(DataSourceReader):
    def __init__(self, table: dict[str, str]):
        self.table = table

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(part) for part in StoredTable(self.table).latest()["files"]] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition.value:
            with StoredTable(self.table).files.open_input_file(partition.value) as file:
                yield from pq.ParquetFile(file).iter_batches()


class TableStore(DataSource):
    @classmethod
    def name(cls) -> str:
        return "simsight-table-store"

    def schema(self) -> StructType:
        table = StoredTable(self.options)
        latest = table.latest()
        if latest is None:
            raise ValueError(f"no table {table.name} in {self.options['location']}")
        return StructType.fromJson(json.loads(latest["schema"]))

    def reader(self, schema: StructType) -> StoreReader:
        return StoreReader(dict(self.options))

    def writer(self, schema: StructType, overwrite: bool) -> StoreWriter:
        return StoreWriter(dict(self.options), schema, overwrite)
